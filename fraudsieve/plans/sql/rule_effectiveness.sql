-- What each rule contributes.
-- uses: explained
SELECT rule_name, count(*) FILTER (fires) AS alerts_generated, count(*) FILTER (fires AND fraud) AS frauds_caught,
       count(*) FILTER (fires AND alone) AS sole_alerts, count(*) FILTER (fires AND alone AND fraud) AS sole_frauds,
       count(*) FILTER (fires AND fraud AND alert_flag = 0) AS frauds_beyond_model,
       round((frauds_caught / greatest(alerts_generated, 1))::DECIMAL(18, 14), 6)::DOUBLE AS precision,
       round((frauds_caught / greatest(count(*) FILTER (fraud), 1))::DECIMAL(18, 14), 6)::DOUBLE AS recall
FROM (SELECT rule_name, alert_flag, actual_fraud = 1 AS fraud,
             [rule_high_amount, rule_off_hours_anomaly, rule_micro_anomaly, rule_big_anomaly_combo] AS fired,
             fired[place] = 1 AS fires, list_sum(fired) = 1 AS alone
      FROM (VALUES (1, 'rule_high_amount'), (2, 'rule_off_hours_anomaly'),
                   (3, 'rule_micro_anomaly'), (4, 'rule_big_anomaly_combo')) AS rules(place, rule_name)
      LEFT JOIN explained ON true)
GROUP BY rule_name
