-- Alerts by priority and band.
-- uses: scored
SELECT review_priority, risk_band, count(*) AS alerts, sum(actual_fraud)::BIGINT AS actual_frauds,
       avg(amount) AS avg_amount, avg(fraud_probability) AS avg_probability
FROM scored
WHERE alert_flag = 1
GROUP BY ALL
