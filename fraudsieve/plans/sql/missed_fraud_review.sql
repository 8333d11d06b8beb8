-- Frauds without an alert.
-- uses: all_screened, upsert_current_scores
SELECT txn_id,
       CASE WHEN txn_id NOT IN (SELECT txn_id FROM score_log) THEN 'never_scored'
            WHEN fraud_probability IS NULL THEN 'scoring_failed'
            ELSE 'below_threshold' END AS miss_cause,
       fraud_probability, amount, rules_alert,
       coalesce(array_to_string(['v' || i FOR i IN range(1, 29) IF extreme_flags[i] = 1], ','), '') AS extreme_signals,
       row_number() OVER (ORDER BY amount DESC NULLS LAST, txn_id) AS loss_rank
FROM all_screened LEFT JOIN upsert_current_scores USING (txn_id)
WHERE class_label = 1 AND coalesce(fraud_probability, 0) < 0.5
