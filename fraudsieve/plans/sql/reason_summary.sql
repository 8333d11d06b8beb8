-- Alerts by whole reason text.
-- uses: explained
SELECT alert_reason, count(*) AS alerts, sum(actual_fraud)::BIGINT AS actual_frauds,
       avg(actual_fraud) AS fraud_rate, avg(fraud_probability) AS avg_probability
FROM explained
WHERE alert_flag = 1
GROUP BY ALL
