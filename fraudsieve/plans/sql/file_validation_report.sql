-- Each file's lines by verdict.
-- uses: file_headers, checked_lines
SELECT file_name, status, count(line_no) AS data_lines,
       count(*) FILTER (verdict = 'bad_shape') AS bad_shape, count(*) FILTER (verdict = 'bad_number') AS bad_number,
       count(*) FILTER (verdict = 'bad_label') AS bad_label, count(*) FILTER (verdict = 'accepted') AS accepted_lines,
       count(*) FILTER (verdict = 'accepted' AND numbers[31] = 1) AS frauds
FROM file_headers LEFT JOIN checked_lines USING (file_name)
GROUP BY ALL
