WITH l AS (SELECT file_name, line_no,
                  regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS text FROM lab_csv_lines),
h AS (SELECT file_name, string_split(replace(text, '"', ''), ';') AS names FROM l WHERE line_no = 1),
want AS (SELECT ['fixed acidity', 'volatile acidity', 'citric acid', 'residual sugar', 'chlorides', 'free sulfur dioxide',
                 'total sulfur dioxide', 'density', 'pH', 'sulphates', 'alcohol', 'quality'] AS w),
hc AS (SELECT file_name, names,
              (len(names) = 12 AND len(list_distinct(names)) = 12 AND len(list_filter(names, lambda x: NOT list_contains(w, x))) = 0) AS header_ok,
              names = w AS same_order
       FROM h, want),
d AS (SELECT l.file_name,
             CASE WHEN text = '' THEN 'blank' WHEN len(string_split(text, ';')) <> len(hc.names) THEN 'bad_width' ELSE 'row' END AS kind
      FROM l JOIN hc USING (file_name) WHERE line_no > 1),
n AS (SELECT file_name, count(*) AS n_lines FROM lab_csv_lines GROUP BY file_name),
k AS (SELECT file_name, count(*) FILTER (WHERE kind = 'blank') AS n_blank, count(*) FILTER (WHERE kind = 'bad_width') AS n_bad_width,
             count(*) FILTER (WHERE kind = 'row') AS n_rows FROM d GROUP BY file_name)
SELECT hc.file_name, hc.header_ok, hc.header_ok AND NOT hc.same_order AS reordered, n.n_lines,
       coalesce(k.n_blank, 0) AS n_blank, coalesce(k.n_bad_width, 0) AS n_bad_width, coalesce(k.n_rows, 0) AS n_rows
FROM hc LEFT JOIN n USING (file_name) LEFT JOIN k USING (file_name)
