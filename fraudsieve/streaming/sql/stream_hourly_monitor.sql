-- Live payments by hour.
-- uses: all_screened
SELECT floor(time_sec / 3600)::BIGINT AS hour_no, count(*) AS transactions,
       coalesce(sum(amount) FILTER (amount > 0), 0) AS total_amount,
       sum(is_micro_amount)::BIGINT AS micro_payments, sum(is_high_amount)::BIGINT AS high_payments,
       sum(rules_alert)::BIGINT AS rule_alerts
FROM all_screened
WHERE split IS NULL AND time_sec IS NOT NULL
GROUP BY ALL
