-- The sweep's row for the operating threshold.
-- uses: sweeps
SELECT 'Model (threshold=0.50)' AS method, alerts_generated, frauds_caught, false_positives, false_negatives,
       precision, recall, f1, alert_rate
FROM sweeps
WHERE population = 'original' AND threshold = 0.5
