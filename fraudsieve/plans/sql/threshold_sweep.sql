-- The sweep on validation and on test.
-- uses: sweeps
SELECT population AS split, threshold,
       CASE WHEN threshold > 0.55 THEN 'High Precision' WHEN threshold > 0.35 THEN 'Balanced'
            ELSE 'Aggressive' END AS monitoring_mode,
       alerts_generated, alert_rate, frauds_caught, recall AS fraud_capture_rate,
       false_positives, false_negatives, precision, recall, f1
FROM sweeps
WHERE population IN ('validation', 'test')
