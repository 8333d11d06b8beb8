-- Scored payments by merchant.
-- uses: scored
SELECT merchant_id, count(*) AS transactions, count(DISTINCT account_id) AS accounts,
       sum(alert_flag)::BIGINT AS alerts, sum(actual_fraud)::BIGINT AS actual_frauds,
       sum(alert_flag * actual_fraud)::BIGINT AS frauds_caught, avg(alert_flag) AS alert_rate,
       quantile_cont(amount, 0.95) AS amount_p95
FROM scored
GROUP BY ALL
