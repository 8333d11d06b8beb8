-- The accepted lines, with the ids of a first load.
-- uses: file_headers, checked_lines
SELECT file_name, line_no, (file_no << 36) + line_no AS txn_id, x[1] AS time_sec,
       x[2] AS v1, x[3] AS v2, x[4] AS v3, x[5] AS v4, x[6] AS v5, x[7] AS v6, x[8] AS v7,
       x[9] AS v8, x[10] AS v9, x[11] AS v10, x[12] AS v11, x[13] AS v12, x[14] AS v13, x[15] AS v14,
       x[16] AS v15, x[17] AS v16, x[18] AS v17, x[19] AS v18, x[20] AS v19, x[21] AS v20, x[22] AS v21,
       x[23] AS v22, x[24] AS v23, x[25] AS v24, x[26] AS v25, x[27] AS v26, x[28] AS v27, x[29] AS v28,
       x[30] AS amount, x[31]::INT AS class_label
FROM (SELECT file_name, line_no, numbers AS x FROM checked_lines WHERE verdict = 'accepted')
JOIN (SELECT file_name, row_number() OVER (ORDER BY file_name) AS file_no FROM file_headers) USING (file_name)
