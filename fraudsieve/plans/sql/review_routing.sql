-- Alert flag, band and routing of each scored payment.
-- uses: scored
SELECT txn_id, fraud_probability, alert_flag, risk_band, review_priority, recommended_action FROM scored
