-- Landed export lines parsed by their file's header: one row per data line with the header's field count.
WITH l AS (SELECT file_name, line_no, regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS text FROM lab_csv_lines),
h AS (SELECT file_name, string_split(replace(text, '"', ''), ';') AS names FROM l WHERE line_no = 1),
d AS (SELECT l.file_name, l.line_no, string_split(l.text, ';') AS fields, h.names FROM l JOIN h USING (file_name)
      WHERE l.line_no > 1 AND l.text <> '' AND len(string_split(l.text, ';')) = len(h.names)),
rows AS (SELECT file_name, line_no,
  nullif(CASE WHEN coalesce(list_position(names, 'fixed acidity'), 0) > 0 THEN fields[list_position(names, 'fixed acidity')] END, '') AS fixed_acidity,
  nullif(CASE WHEN coalesce(list_position(names, 'volatile acidity'), 0) > 0 THEN fields[list_position(names, 'volatile acidity')] END, '') AS volatile_acidity,
  nullif(CASE WHEN coalesce(list_position(names, 'citric acid'), 0) > 0 THEN fields[list_position(names, 'citric acid')] END, '') AS citric_acid,
  nullif(CASE WHEN coalesce(list_position(names, 'residual sugar'), 0) > 0 THEN fields[list_position(names, 'residual sugar')] END, '') AS residual_sugar,
  nullif(CASE WHEN coalesce(list_position(names, 'chlorides'), 0) > 0 THEN fields[list_position(names, 'chlorides')] END, '') AS chlorides,
  nullif(CASE WHEN coalesce(list_position(names, 'free sulfur dioxide'), 0) > 0 THEN fields[list_position(names, 'free sulfur dioxide')] END, '') AS free_sulfur_dioxide,
  nullif(CASE WHEN coalesce(list_position(names, 'total sulfur dioxide'), 0) > 0 THEN fields[list_position(names, 'total sulfur dioxide')] END, '') AS total_sulfur_dioxide,
  nullif(CASE WHEN coalesce(list_position(names, 'density'), 0) > 0 THEN fields[list_position(names, 'density')] END, '') AS density,
  nullif(CASE WHEN coalesce(list_position(names, 'pH'), 0) > 0 THEN fields[list_position(names, 'pH')] END, '') AS pH,
  nullif(CASE WHEN coalesce(list_position(names, 'sulphates'), 0) > 0 THEN fields[list_position(names, 'sulphates')] END, '') AS sulphates,
  nullif(CASE WHEN coalesce(list_position(names, 'alcohol'), 0) > 0 THEN fields[list_position(names, 'alcohol')] END, '') AS alcohol,
  nullif(CASE WHEN coalesce(list_position(names, 'quality'), 0) > 0 THEN fields[list_position(names, 'quality')] END, '') AS quality
  FROM d)
