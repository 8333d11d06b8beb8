-- Runs of alerts on an account with gaps of at most a day.
-- uses: scored
SELECT account_id, min(time_sec) AS start_sec, max(time_sec) AS end_sec, min(txn_id) AS case_id,
       count(*) AS alerts, sum(actual_fraud)::BIGINT AS actual_frauds, sum(greatest(amount, 0)) AS exposure,
       max(fraud_probability) AS max_probability, arg_max(review_priority, fraud_probability) AS review_priority,
       row_number() OVER (ORDER BY max(fraud_probability) DESC, sum(greatest(amount, 0)) DESC, min(txn_id)) AS case_rank
FROM (SELECT *, count(*) FILTER (gap > 86400) OVER (PARTITION BY account_id, alone ORDER BY time_sec) AS run
      FROM (SELECT *, time_sec - lag(time_sec) OVER (PARTITION BY account_id, alone ORDER BY time_sec) AS gap
            FROM (SELECT *, if(account_id IS NULL OR time_sec IS NULL, txn_id, NULL) AS alone
                  FROM scored WHERE alert_flag = 1)))
GROUP BY account_id, alone, run
