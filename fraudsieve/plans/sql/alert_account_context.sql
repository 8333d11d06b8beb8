-- Each alert compared with every earlier payment of its account and merchant.
-- uses: scored, payments
SELECT txn_id, fraud_probability,
       if(account_id IS NULL OR time_sec IS NULL, NULL,
          (SELECT count(*) FROM payments p
           WHERE p.account_id = a.account_id AND p.time_sec < a.time_sec AND p.time_sec >= a.time_sec - 86400)
       ) AS account_payments,
       (SELECT max(p.amount) FROM payments p
        WHERE p.account_id = a.account_id AND p.time_sec < a.time_sec AND p.time_sec >= a.time_sec - 86400
       ) AS account_max_amount,
       time_sec - (SELECT max(p.time_sec) FROM payments p
                   WHERE p.account_id = a.account_id AND p.time_sec < a.time_sec) AS seconds_since_previous,
       if(merchant_id IS NULL OR time_sec IS NULL, NULL,
          (SELECT count(*) FROM payments p
           WHERE p.merchant_id = a.merchant_id AND p.time_sec < a.time_sec AND p.time_sec >= a.time_sec - 3600)
       ) AS merchant_payments
FROM scored a
WHERE alert_flag = 1
