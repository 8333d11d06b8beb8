-- Balanced weights of the training rows.
-- uses: stratified_split
SELECT txn_id, class_label,
       count(*) OVER () / (count(DISTINCT class_label) OVER () * count(*) OVER (PARTITION BY class_label)) AS weight
FROM stratified_split
WHERE split = 'train'
