-- The three amount cutoffs.
-- uses: train_quantiles
SELECT coalesce(max(size), 0) AS amounts_used,
       max(cutoff) FILTER (level = 0.05) AS amount_micro,
       max(cutoff) FILTER (level = 0.95) AS amount_high,
       max(cutoff) FILTER (level = 0.99) AS amount_very_high
FROM train_quantiles
WHERE feature = 'amount'
