-- Every payment of the history and of the live feed, once.
SELECT 'history' AS source, txn_id, account_id, merchant_id, received_at, amount FROM transactions
UNION
SELECT 'live', txn_id, account_id, merchant_id, received_at, amount FROM live_transactions
