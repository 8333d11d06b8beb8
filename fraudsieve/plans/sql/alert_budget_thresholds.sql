-- The lowest validation score that keeps alerts within each budget, applied to validation and test.
-- uses: standings, scored
SELECT split, budget, threshold,
       count(*) FILTER (fraud_probability >= threshold) AS alerts_generated,
       alerts_generated / greatest(count(txn_id), 1) AS alert_rate,
       count(*) FILTER (fraud_probability >= threshold AND actual_fraud = 1) AS frauds_caught,
       frauds_caught / greatest(alerts_generated, 1) AS precision,
       frauds_caught / greatest(count(*) FILTER (actual_fraud = 1), 1) AS recall
FROM (SELECT budget::DOUBLE AS budget, min(fraud_probability) AS threshold, unnest(['validation', 'test']) AS split
      FROM (VALUES (0.001), (0.005), (0.01), (0.02), (0.05)) AS budgets(budget)
      LEFT JOIN (SELECT *, count(*) OVER () AS size FROM standings WHERE population = 'validation')
        ON alerts <= budget * size
      GROUP BY budgets.budget)
LEFT JOIN scored USING (split)
GROUP BY split, budget, threshold
