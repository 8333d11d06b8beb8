-- Rounded means of alerted and unalerted payments.
-- uses: scored
SELECT alert_flag, count(*) AS transactions, round(avg(amount)::DECIMAL(38, 9), 2)::DOUBLE AS avg_amount,
       round(avg(fraud_probability)::DECIMAL(18, 13), 6)::DOUBLE AS avg_probability,
       round(avg(actual_fraud)::DECIMAL(18, 14), 6)::DOUBLE AS fraud_rate
FROM scored
GROUP BY ALL
