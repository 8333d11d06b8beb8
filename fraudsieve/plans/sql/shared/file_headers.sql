-- Every file with its header names and status.
-- uses: line_fields
SELECT file_name, any_value(fields) FILTER (line_no = 1) AS names,
       CASE WHEN NOT coalesce(list_has_all(names, ['Amount', 'Class']), false) THEN 'missing_column'
            WHEN list_unique(names) < len(names) THEN 'repeated_column'
            ELSE 'accepted' END AS status
FROM line_fields
GROUP BY file_name
