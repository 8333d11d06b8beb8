-- One row per payment and raw input.
-- uses: payments, stratified_split
SELECT txn_id, class_label, split, feature, value
FROM (SELECT * FROM payments JOIN stratified_split USING (txn_id, class_label))
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^(time_sec|v\d+|amount)$')))
