-- Scored payments with their routing and calendar columns.
-- uses: payments, upsert_current_scores, bands, stratified_split
SELECT txn_id, account_id, merchant_id, time_sec, amount, split, class_label AS actual_fraud,
       score_id, fraud_probability, (fraud_probability >= 0.5)::INT AS alert_flag,
       risk_band, review_priority, recommended_action, lowest AS band_floor,
       ((floor(time_sec / 3600)::BIGINT % 24 + 24) % 24)::INT AS hour_proxy,
       floor(time_sec / 86400)::BIGINT AS day_no, floor(time_sec / 604800)::BIGINT AS week_no
FROM payments
JOIN stratified_split USING (txn_id, class_label)
JOIN upsert_current_scores USING (txn_id)
JOIN bands ON fraud_probability >= lowest AND fraud_probability < beyond
