-- Runs of three or more test charges at a merchant.
-- uses: payments, amount_cutoffs
SELECT merchant_id, min(time_sec) AS start_sec, max(time_sec) AS end_sec,
       count(*) AS charges, count(DISTINCT account_id) AS accounts
FROM (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY merchant_id ORDER BY time_sec) AS run
      FROM (SELECT *, time_sec - lag(time_sec) OVER (PARTITION BY merchant_id ORDER BY time_sec) AS gap
            FROM payments, amount_cutoffs
            WHERE amount >= 0 AND amount < amount_micro AND merchant_id IS NOT NULL AND time_sec IS NOT NULL))
GROUP BY merchant_id, run
HAVING charges >= 3
