-- Every candidate threshold on each split, on each week, and on all payments under both sets of labels.
-- Ratios pass through a decimal so that halves round up.
-- uses: scored, merge_label_updates, thresholds
WITH members AS (
    SELECT unnest([split, 'original', 'restated', week_no::VARCHAR]) AS population,
           unnest([actual_fraud, actual_fraud, current_label, actual_fraud]) = 1 AS fraud, fraud_probability
    FROM scored JOIN merge_label_updates USING (txn_id)
    UNION ALL
    SELECT unnest(['validation', 'test', 'original', 'restated']), NULL, NULL
)
SELECT population, threshold,
       count(*) FILTER (fraud_probability >= threshold) AS alerts_generated,
       count(*) FILTER (fraud) AS frauds,
       count(*) FILTER (fraud AND fraud_probability >= threshold) AS frauds_caught,
       alerts_generated - frauds_caught AS false_positives,
       frauds - frauds_caught AS false_negatives,
       round((frauds_caught / greatest(alerts_generated, 1))::DECIMAL(18, 14), 6)::DOUBLE AS precision,
       round((frauds_caught / greatest(frauds, 1))::DECIMAL(18, 14), 6)::DOUBLE AS recall,
       round((2 * frauds_caught / greatest(alerts_generated + frauds, 1))::DECIMAL(18, 14), 6)::DOUBLE AS f1,
       round((alerts_generated / greatest(count(fraud), 1))::DECIMAL(18, 14), 6)::DOUBLE AS alert_rate
FROM members, thresholds
GROUP BY population, threshold
