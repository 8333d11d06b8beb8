-- One point per distinct score, and the end point.
-- uses: standings
SELECT DISTINCT fraud_probability AS threshold, alerts AS alerts_generated, caught AS frauds_caught,
       caught / alerts AS precision, caught / greatest(frauds, 1) AS recall
FROM standings
WHERE population = 'all'
UNION ALL
SELECT NULL, 0, 0, 1, 0
