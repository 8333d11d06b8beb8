-- Interpolated train quantiles of the amount and of each signal's absolute value.
-- uses: raw_values
SELECT feature, level, len(sorted) AS size,
       level * (size - 1) AS place,
       sorted[floor(place)::BIGINT + 1] AS below,
       below + (sorted[ceil(place)::BIGINT + 1] - below) * (place - floor(place)) AS cutoff
FROM (SELECT feature, list_sort(list(if(feature = 'amount', value, abs(value)))) AS sorted
      FROM raw_values WHERE split = 'train' AND value IS NOT NULL GROUP BY feature),
     (VALUES (0.05), (0.95), (0.99)) AS levels(level)
