-- The payments whose latest score alerts.
-- uses: scored
SELECT txn_id, score_id, fraud_probability, amount, risk_band, review_priority FROM scored WHERE alert_flag = 1
