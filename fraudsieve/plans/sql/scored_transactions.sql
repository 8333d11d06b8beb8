-- The test split at the chosen threshold.
-- uses: explained, select_threshold
SELECT explained.* EXCLUDE (split, rule_high_amount, rule_off_hours_anomaly, rule_micro_anomaly,
                            rule_big_anomaly_combo, rules_alert)
                   REPLACE ((fraud_probability >= threshold)::INT AS alert_flag)
FROM explained, select_threshold
WHERE split = 'test'
