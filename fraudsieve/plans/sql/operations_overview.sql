-- The overlap of model and rules on the test split.
-- uses: scored_transactions, rules_baseline, select_threshold, threshold_sweep
SELECT threshold, chosen.monitoring_mode, counts.* EXCLUDE (high_rate, critical_rate), tested.precision, tested.recall,
       round(high_rate::DECIMAL(18, 14), 6)::DOUBLE AS high_band_fraud_rate,
       round(critical_rate::DECIMAL(18, 14), 6)::DOUBLE AS critical_band_fraud_rate
FROM select_threshold AS chosen JOIN threshold_sweep AS tested USING (threshold),
     (SELECT count(*) FILTER (alert_flag = 1) AS model_alerts,
             count(*) FILTER (rules_alert = 1) AS rules_alerts,
             count(*) FILTER (alert_flag + rules_alert = 2) AS shared_alerts,
             count(*) FILTER (actual_fraud = 1 AND alert_flag + rules_alert = 2) AS caught_by_both,
             count(*) FILTER (actual_fraud = 1 AND alert_flag > rules_alert) AS caught_by_model_only,
             count(*) FILTER (actual_fraud = 1 AND alert_flag < rules_alert) AS caught_by_rules_only,
             count(*) FILTER (actual_fraud = 1 AND alert_flag + rules_alert = 0) AS missed_by_both,
             avg(actual_fraud) FILTER (risk_band = 'High') AS high_rate,
             avg(actual_fraud) FILTER (risk_band = 'Critical') AS critical_rate
      FROM scored_transactions JOIN rules_baseline USING (txn_id)) AS counts
WHERE tested.split = 'test'
