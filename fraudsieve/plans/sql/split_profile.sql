-- Size and fraud rate per split and overall.
-- uses: stratified_split
SELECT coalesce(split, 'all') AS split, count(*) AS transactions,
       count(*) FILTER (class_label = 1) AS frauds, coalesce(avg(class_label), 0) AS fraud_rate
FROM stratified_split
GROUP BY ROLLUP (stratified_split.split)
