-- Every delivered line as a list of unquoted fields; null if a quote stays open.
SELECT file_name, line_no, trim(line, ' ') = '' AS blank,
       if(len(string_split(line, '"')) % 2 = 1,
          [trim(regexp_replace(trim(field, ' '), '(?s)^"(.*)"$', '\1'), ' ')
           FOR field IN regexp_extract_all(line || ',', '((?:[^,"]|"[^"]*")*),', 1)],
          NULL) AS fields
FROM (SELECT *, regexp_replace(line_text, '^\x{FEFF}|\r$', '', 'g') AS line FROM txn_file_lines)
