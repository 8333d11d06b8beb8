-- Alerts under each single reason and priority, with totals.
-- uses: explained
SELECT reason, priority AS review_priority, count(*) AS alerts, sum(actual_fraud)::BIGINT AS actual_frauds,
       avg(actual_fraud) AS fraud_rate
FROM explained,
     unnest(string_split(alert_reason, ' | ') || ['All']) AS reasons(reason),
     unnest([review_priority, 'All']) AS priorities(priority)
WHERE alert_flag = 1
GROUP BY ALL
