-- Gaps and ranges of each raw input per class.
SELECT class_label, column_name,
       count(*) FILTER (value IS NULL) AS null_count, count(*) FILTER (isnan(value)) AS nan_count,
       count(present) AS present_count, min(present) AS min_value, max(present) AS max_value,
       avg(present) AS mean_value, stddev_pop(present) AS stddev_value
FROM (SELECT *, if(isnan(value), NULL, value) AS present
      FROM transactions UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^(time_sec|v\d+|amount)$'))))
GROUP BY ALL
