-- Every data line with its verdict and its 31 numbers: time, signals, amount and label.
-- uses: line_fields, file_headers
SELECT file_name, line_no, names,
       [fields[list_position(names, name)]
        FOR name IN ['Time'] || ['V' || i FOR i IN range(1, 29)] || ['Amount', 'Class']] AS texts,
       [CASE WHEN coalesce(text, '') IN ('', 'NA', 'NaN') THEN NULL
             WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             THEN coalesce(try_cast(text AS DOUBLE), 'NaN')
             ELSE 'NaN'::DOUBLE END FOR text IN texts] AS numbers,
       CASE WHEN status != 'accepted' THEN status
            WHEN len(fields) IS DISTINCT FROM len(names) THEN 'bad_shape'
            WHEN list_contains([isfinite(number) FOR number IN numbers[1:30]], false) THEN 'bad_number'
            WHEN numbers[31] IN (0, 1) THEN 'accepted'
            ELSE 'bad_label' END AS verdict
FROM line_fields JOIN file_headers USING (file_name)
WHERE line_no != 1 AND NOT blank
