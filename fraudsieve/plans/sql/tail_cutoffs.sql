-- The tail cutoff of each of the 28 signals.
-- uses: train_quantiles
SELECT feature, coalesce(size, 0) AS values_used, cutoff
FROM (SELECT 'v' || range AS feature FROM range(1, 29))
LEFT JOIN (SELECT * FROM train_quantiles WHERE level = 0.99) USING (feature)
