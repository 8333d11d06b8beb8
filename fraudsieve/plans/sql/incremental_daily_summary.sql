-- The summary by day and band, computed at once.
-- uses: scored
SELECT day_no, risk_band, count(*) AS transactions, sum(alert_flag)::BIGINT AS alerts,
       sum(actual_fraud)::BIGINT AS actual_frauds, avg(fraud_probability) AS avg_probability
FROM scored
WHERE day_no IS NOT NULL
GROUP BY ALL
