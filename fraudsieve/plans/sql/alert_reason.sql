-- The reason text of each scored payment.
-- uses: explained
SELECT txn_id, fraud_probability, alert_reason FROM explained
