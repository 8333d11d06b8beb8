-- The rules and the model on the test split.
-- uses: explained, select_threshold, threshold_sweep
SELECT 'Rules baseline' AS method, alerts AS alerts_generated, caught AS frauds_caught,
       alerts - caught AS false_positives, frauds - caught AS false_negatives,
       round((caught / greatest(alerts, 1))::DECIMAL(18, 14), 6)::DOUBLE AS precision,
       round((caught / greatest(frauds, 1))::DECIMAL(18, 14), 6)::DOUBLE AS recall,
       round((2 * caught / greatest(alerts + frauds, 1))::DECIMAL(18, 14), 6)::DOUBLE AS f1,
       round((alerts / greatest(size, 1))::DECIMAL(18, 14), 6)::DOUBLE AS alert_rate
FROM (SELECT count(*) AS size, count(*) FILTER (rules_alert = 1) AS alerts,
             count(*) FILTER (actual_fraud = 1) AS frauds,
             count(*) FILTER (rules_alert = 1 AND actual_fraud = 1) AS caught
      FROM explained WHERE split = 'test')
UNION ALL
SELECT printf('Model (threshold=%.2f)', threshold), alerts_generated, frauds_caught,
       false_positives, false_negatives, precision, recall, f1, alert_rate
FROM threshold_sweep
WHERE split = 'test' AND threshold = (SELECT threshold FROM select_threshold)
