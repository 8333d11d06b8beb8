-- The stretches of time, after since and through until, in which an arrived payment stood as a known fraud.
-- uses: arrivals
SELECT account_id, merchant_id, greatest(received_at, reported_at) AS since, until
FROM (SELECT *, lead(reported_at, 1, 'infinity') OVER (PARTITION BY txn_id ORDER BY reported_at, update_id) AS until
      FROM label_updates WHERE class_label IN (0, 1))
JOIN arrivals USING (txn_id)
WHERE class_label = 1
