WITH l AS (SELECT file_name, line_no, line,
                  regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS text FROM lab_csv_lines),
h AS (SELECT file_name, len(string_split(replace(text, '"', ''), ';')) AS expected FROM l WHERE line_no = 1),
d AS (SELECT l.*, len(string_split(text, ';')) AS n_fields, h.expected FROM l JOIN h USING (file_name)
      WHERE line_no > 1 AND text <> '')
SELECT file_name, line_no, CAST(n_fields AS INTEGER) AS n_fields, CAST(expected AS INTEGER) AS expected,
       CASE WHEN n_fields < expected THEN 'too_few_fields' ELSE 'too_many_fields' END AS reason, line
FROM d WHERE n_fields <> expected
