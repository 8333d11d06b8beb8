-- Labelled payments with NaN as null.
SELECT txn_id, account_id, merchant_id, received_at, class_label,
       if(isnan(COLUMNS('^(time_sec|v\d+|amount)$')), NULL, COLUMNS('^(time_sec|v\d+|amount)$'))
FROM transactions
