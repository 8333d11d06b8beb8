-- Class means, ROC AUC by mid-ranks, and extreme counts of each signal on train.
-- uses: raw_values, tail_cutoffs
SELECT feature, fraud_mean, other_mean,
       (fraud_ranks - frauds * (frauds + 1) / 2) / nullif(frauds * others, 0) AS roc_auc,
       extreme_rows, extreme_frauds
FROM (SELECT feature,
             avg(value) FILTER (class_label = 1) AS fraud_mean, avg(value) FILTER (class_label = 0) AS other_mean,
             count(*) FILTER (class_label = 1) AS frauds, count(*) FILTER (class_label = 0) AS others,
             sum(mid_rank) FILTER (class_label = 1) AS fraud_ranks,
             count(*) FILTER (abs(value) > cutoff) AS extreme_rows,
             count(*) FILTER (abs(value) > cutoff AND class_label = 1) AS extreme_frauds
      FROM tail_cutoffs
      LEFT JOIN (SELECT *, rank() OVER (PARTITION BY feature ORDER BY value)
                           + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mid_rank
                 FROM raw_values WHERE split = 'train' AND value IS NOT NULL) USING (feature)
      GROUP BY ALL)
