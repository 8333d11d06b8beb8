-- Scored payments by actual and predicted class.
-- uses: scored
SELECT cell.actual_fraud, predicted_fraud, count(txn_id) AS transactions
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cell(actual_fraud, predicted_fraud)
LEFT JOIN scored ON scored.actual_fraud = cell.actual_fraud AND alert_flag = predicted_fraud
GROUP BY ALL
