-- Population stability index over train deciles and a bin for missing values.
-- uses: raw_values, live_payments
WITH sides AS (
    SELECT 'train' AS side, feature, value FROM raw_values WHERE split = 'train'
    UNION ALL
    SELECT 'live', feature, value
    FROM live_payments UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^(v\d+|amount)$')))
), edges AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature, list_sort(list(value)) AS sorted
          FROM sides WHERE side = 'train' AND value IS NOT NULL GROUP BY ALL)
), binned AS (
    SELECT side, feature, if(value IS NULL, 10, coalesce(len([e FOR e IN edges IF e < value]), 0)) AS bin
    FROM sides LEFT JOIN edges USING (feature)
), counts AS (
    SELECT feature, bin, count(*) FILTER (side = 'train') AS train, count(*) FILTER (side = 'live') AS live
    FROM (SELECT if(n = 0, 'amount', 'v' || n) AS feature, bin FROM range(29) AS f(n), range(11) AS b(bin))
    LEFT JOIN binned USING (feature, bin)
    GROUP BY ALL
), shares AS (
    SELECT *, (train + 0.5) / (sum(train) OVER (PARTITION BY feature)::DOUBLE + 5.5) AS train_share,
              (live + 0.5) / (sum(live) OVER (PARTITION BY feature)::DOUBLE + 5.5) AS live_share
    FROM counts
)
SELECT feature, sum((live_share - train_share) * ln(live_share / train_share)) AS psi,
       max(train) FILTER (bin = 10) AS train_missing, max(live) FILTER (bin = 10) AS live_missing
FROM shares
GROUP BY ALL
