-- Where each scored payment stands within its split and among all payments.
-- uses: scored
SELECT population, actual_fraud, fraud_probability,
       count(*) OVER from_top AS alerts,
       sum(actual_fraud) OVER from_top::BIGINT AS caught,
       sum(actual_fraud) OVER (PARTITION BY population, fraud_probability) AS tied_frauds,
       sum(actual_fraud) OVER (PARTITION BY population) AS frauds
FROM (SELECT unnest([split, 'all']) AS population, actual_fraud, fraud_probability FROM scored)
WINDOW from_top AS (PARTITION BY population ORDER BY fraud_probability DESC)
