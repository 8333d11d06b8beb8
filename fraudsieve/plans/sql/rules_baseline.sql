-- The screening rules on every labelled payment.
-- uses: all_screened
SELECT txn_id, COLUMNS('^rule') FROM all_screened WHERE split IS NOT NULL
