-- Each day's hundred most urgent payments.
-- uses: scored
SELECT *, count(*) FILTER (alert_flag = 1 AND day_rank > 100) OVER (PARTITION BY day_no) AS alerts_left_over
FROM (SELECT day_no,
             row_number() OVER (PARTITION BY day_no
                                ORDER BY fraud_probability DESC, amount DESC NULLS LAST, txn_id)::INT AS day_rank,
             txn_id, fraud_probability, amount, alert_flag, actual_fraud
      FROM scored WHERE day_no IS NOT NULL)
QUALIFY day_rank <= 100
