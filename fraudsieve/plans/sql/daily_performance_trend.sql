-- Daily counts with trailing ratios.
-- uses: payments, upsert_current_scores
SELECT *, sum(frauds_caught) OVER seven_days / greatest(sum(alerts) OVER seven_days, 1) AS precision_7d,
       sum(frauds_caught) OVER seven_days / greatest(sum(actual_frauds) OVER seven_days, 1) AS recall_7d
FROM (SELECT floor(time_sec / 86400)::BIGINT AS day_no, count(*) AS transactions,
             count(*) - count(fraud_probability) AS unscored, count(*) FILTER (fraud_probability >= 0.5) AS alerts,
             sum(class_label)::BIGINT AS actual_frauds,
             count(*) FILTER (fraud_probability >= 0.5 AND class_label = 1) AS frauds_caught
      FROM payments LEFT JOIN upsert_current_scores USING (txn_id)
      WHERE time_sec IS NOT NULL
      GROUP BY ALL)
WINDOW seven_days AS (ORDER BY day_no RANGE 6 PRECEDING)
