-- The headline numbers.
-- uses: stratified_split, amount_cutoffs, select_threshold, ranking_quality
SELECT sizes.*, amount_micro, amount_high, amount_very_high, threshold, monitoring_mode, quality.*
FROM (SELECT count(*) AS total_rows,
             count(*) FILTER (split = 'train') AS train_rows,
             count(*) FILTER (split = 'validation') AS validation_rows,
             count(*) FILTER (split = 'test') AS test_rows,
             coalesce(avg(class_label) FILTER (split = 'train'), 0) AS train_fraud_rate,
             coalesce(avg(class_label) FILTER (split = 'validation'), 0) AS validation_fraud_rate,
             coalesce(avg(class_label) FILTER (split = 'test'), 0) AS test_fraud_rate
      FROM stratified_split) AS sizes,
     amount_cutoffs, select_threshold,
     (SELECT max(roc_auc) FILTER (population = 'validation') AS validation_roc_auc,
             max(average_precision) FILTER (population = 'validation') AS validation_average_precision,
             max(roc_auc) FILTER (population = 'test') AS test_roc_auc,
             max(average_precision) FILTER (population = 'test') AS test_average_precision
      FROM ranking_quality) AS quality
