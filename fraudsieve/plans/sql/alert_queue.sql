-- All alerts in order of urgency.
-- uses: explained
SELECT fraud_probability, risk_band, review_priority, alert_reason, recommended_action, actual_fraud,
       amount, log_amount, is_high_amount, is_very_high_amount, is_micro_amount, is_night_proxy,
       extreme_v_count, pca_anomaly_score, time_sec, hour_proxy, signals, extreme_flags, alert_flag, txn_id,
       row_number() OVER (ORDER BY fraud_probability DESC, amount DESC NULLS LAST, txn_id) AS queue_rank
FROM explained
WHERE alert_flag = 1
