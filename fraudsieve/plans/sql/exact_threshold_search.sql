-- The best distinct validation score, applied to validation and test.
-- uses: standings, scored
SELECT split, threshold,
       count(*) FILTER (fraud_probability >= threshold) AS alerts_generated,
       count(*) FILTER (fraud_probability >= threshold AND actual_fraud = 1) AS frauds_caught,
       frauds_caught / greatest(alerts_generated, 1) AS precision,
       frauds_caught / greatest(count(*) FILTER (actual_fraud = 1), 1) AS recall,
       2 * frauds_caught / greatest(alerts_generated + count(*) FILTER (actual_fraud = 1), 1) AS f1
FROM (SELECT threshold, unnest(['validation', 'test']) AS split
      FROM (SELECT fraud_probability AS threshold, 5 * caught >= 2 * alerts AS precise
            FROM standings WHERE population = 'validation'
            ORDER BY precise DESC, caught / (alerts + frauds) DESC, precise::INT * caught / alerts DESC, threshold
            LIMIT 1))
LEFT JOIN scored USING (split)
GROUP BY split, threshold
