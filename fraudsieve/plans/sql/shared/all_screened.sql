-- Features with the outcome of the four screening rules.
-- uses: all_features
SELECT *,
       is_very_high_amount AS rule_high_amount,
       is_night_proxy * (extreme_v_count >= 2)::INT AS rule_off_hours_anomaly,
       is_micro_amount * (extreme_v_count >= 3)::INT AS rule_micro_anomaly,
       is_high_amount * (extreme_v_count >= 3)::INT AS rule_big_anomaly_combo,
       rule_high_amount | rule_off_hours_anomaly | rule_micro_anomaly | rule_big_anomaly_combo AS rules_alert
FROM all_features
