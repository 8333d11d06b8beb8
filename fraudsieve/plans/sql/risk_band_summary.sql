-- Scored payments by band.
-- uses: scored
SELECT risk_band, count(*) AS transactions, avg(fraud_probability) AS avg_probability,
       sum(actual_fraud)::BIGINT AS actual_frauds, avg(actual_fraud) AS fraud_rate, avg(amount) AS avg_amount
FROM scored
GROUP BY ALL
