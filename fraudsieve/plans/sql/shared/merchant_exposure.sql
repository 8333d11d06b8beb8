-- Each merchant's accounts, their weeks with a payment there, and those whose first fraud followed one within a week.
-- uses: payments
SELECT *, sum(exposed_accounts) OVER () / sum(visits) OVER () AS rate
FROM (SELECT merchant_id, count(DISTINCT account_id) AS accounts,
             count(DISTINCT (account_id, floor(time_sec / 604800))) AS visits,
             count(DISTINCT account_id) FILTER (until_fraud > 0 AND until_fraud <= 604800) AS exposed_accounts
      FROM (SELECT *, min(time_sec) FILTER (class_label = 1) OVER (PARTITION BY account_id) - time_sec AS until_fraud
            FROM payments WHERE account_id IS NOT NULL AND time_sec IS NOT NULL)
      WHERE merchant_id IS NOT NULL
      GROUP BY merchant_id)
