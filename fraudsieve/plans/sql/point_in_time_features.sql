-- Each payment compared with all that was known of its account and merchant before it arrived.
-- uses: arrivals, fraud_spells
SELECT source, txn_id,
       if(account_id IS NULL, NULL, count(*) OVER account) AS account_prior_payments,
       if(account_id IS NULL, NULL,
          (SELECT count(*) FROM fraud_spells f
           WHERE f.account_id = p.account_id AND since < received_at AND received_at <= until)
       ) AS account_known_frauds,
       avg(amount) FILTER (amount > 0 AND NOT isnan(amount) AND account_id IS NOT NULL) OVER account
           AS account_mean_amount,
       if(merchant_id IS NULL, NULL, rank() OVER (PARTITION BY merchant_id ORDER BY received_at) - 1)
           AS merchant_prior_payments,
       if(merchant_id IS NULL, NULL,
          (SELECT count(*) FROM fraud_spells f
           WHERE f.merchant_id = p.merchant_id AND since < received_at AND received_at <= until)
       ) AS merchant_known_frauds,
       if(account_id IS NULL OR merchant_id IS NULL, NULL,
          (received_at = min(received_at) OVER (PARTITION BY account_id, merchant_id))::INT) AS is_new_merchant
FROM arrivals p
WINDOW account AS (PARTITION BY account_id ORDER BY received_at
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
