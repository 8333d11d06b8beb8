-- The label of each payment that has reached an age, as it stood then, compared with its final label.
-- uses: payments, merge_label_updates
SELECT age_days, count(txn_id) AS transactions, sum(final)::BIGINT AS final_frauds,
       sum((final > known)::INT)::BIGINT AS frauds_still_hidden,
       sum((final < known)::INT)::BIGINT AS frauds_later_cleared,
       (final_frauds - frauds_still_hidden) / nullif(final_frauds, 0) AS known_fraud_share
FROM (SELECT age_days, txn_id, current_label AS final,
             coalesce((SELECT first(u.class_label ORDER BY u.reported_at DESC, u.update_id DESC)
                       FROM label_updates AS u
                       WHERE u.txn_id = timed.txn_id AND u.class_label IN (0, 1)
                         AND epoch(u.reported_at - TIMESTAMP '2025-03-03') - time_sec <= 86400 * age_days),
                      original_label) AS known
      FROM (VALUES (1), (3), (7), (14), (30), (60), (90)) AS ages(age_days)
      LEFT JOIN (SELECT *, epoch(greatest(max(received_at) OVER (), (SELECT max(reported_at) FROM label_updates))
                                 - TIMESTAMP '2025-03-03') AS end_sec
                 FROM payments JOIN merge_label_updates USING (txn_id)) AS timed
        ON time_sec + 86400 * age_days <= end_sec)
GROUP BY age_days
