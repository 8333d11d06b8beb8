-- Scored payments by hour of day, including those without one.
-- uses: scored
SELECT hour_proxy, count(*) AS transactions, count(*) FILTER (alert_flag = 1) AS alerts,
       count(*) FILTER (actual_fraud = 1) AS actual_frauds, avg(actual_fraud) AS fraud_rate
FROM scored
GROUP BY ALL
