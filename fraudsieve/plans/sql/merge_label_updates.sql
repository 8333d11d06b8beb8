-- Each payment's label after its latest decided report.
SELECT txn_id, own.class_label AS original_label,
       coalesce(verdict.class_label, own.class_label) AS current_label,
       (current_label != original_label)::INT AS label_changed, update_id, reported_by, remark
FROM transactions AS own
LEFT JOIN (SELECT * FROM label_updates WHERE class_label IN (0, 1)
           QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY reported_at DESC, update_id DESC) = 1
          ) AS verdict USING (txn_id)
