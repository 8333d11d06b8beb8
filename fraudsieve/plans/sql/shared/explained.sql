-- Scored payments with their features, rule outcomes and reasons.
-- uses: scored, all_screened
SELECT screened.* EXCLUDE (class_label), actual_fraud, fraud_probability, alert_flag, risk_band,
       coalesce(nullif(concat_ws(' | ',
           CASE risk_band WHEN 'Critical' THEN 'Critical model score' WHEN 'High' THEN 'Above high-risk threshold' END,
           CASE 1 WHEN is_very_high_amount THEN 'Very high transaction amount'
                  WHEN is_high_amount THEN 'High transaction amount' END,
           CASE WHEN is_micro_amount = 1 AND band_floor > 0.5 THEN 'Micro-transaction anomaly' END,
           CASE WHEN is_night_proxy = 1 AND band_floor > 0.5 THEN 'Off-hours activity' END,
           CASE WHEN extreme_v_count > 2 THEN 'Multiple PCA anomaly signals'
                WHEN extreme_v_count > 0 AND band_floor > 0.5 THEN 'PCA anomaly present' END
       ), ''), 'Routine flag') AS alert_reason,
       review_priority, recommended_action
FROM all_screened AS screened JOIN scored USING (txn_id, split)
