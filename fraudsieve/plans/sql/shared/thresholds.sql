-- The candidate thresholds.
SELECT range / 10 AS threshold FROM range(3, 10)
