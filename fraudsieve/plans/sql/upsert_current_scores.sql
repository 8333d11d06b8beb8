-- The latest valid log entry of each payment.
SELECT txn_id, score_id, score AS fraud_probability
FROM score_log
WHERE score BETWEEN 0 AND 1 AND NOT isnan(score)
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, score_id DESC) = 1
