-- Live payments, each once and with NaN as null.
SELECT DISTINCT txn_id, account_id, merchant_id, received_at,
       if(isnan(COLUMNS('^(time_sec|v\d+|amount)$')), NULL, COLUMNS('^(time_sec|v\d+|amount)$'))
FROM live_transactions
