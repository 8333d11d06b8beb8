-- Each large payment joined with every test charge shortly before it.
-- uses: payments, amount_cutoffs
SELECT large.txn_id, large.account_id, large.amount, large.class_label AS actual_fraud,
       count(*) AS test_charges,
       first(test.txn_id ORDER BY test.time_sec DESC, test.txn_id DESC) AS test_txn_id,
       min(large.time_sec - test.time_sec) AS gap_sec
FROM amount_cutoffs, payments AS large JOIN payments AS test USING (account_id)
WHERE large.amount > amount_high AND test.amount >= 0 AND test.amount < amount_micro
  AND test.time_sec < large.time_sec AND test.time_sec >= large.time_sec - 86400
GROUP BY ALL
