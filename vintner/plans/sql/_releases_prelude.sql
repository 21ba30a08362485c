-- Release files parsed as strict JSON objects: a trailing comma or truncation does not parse.
WITH f AS (
  SELECT path, committed_at, body,
         coalesce(json_valid(body) AND NOT regexp_matches(body, ',\s*[}\]]'), false) AS parses
  FROM release_files),
o AS (
  SELECT path, committed_at, body, parses AND json_type(CASE WHEN parses THEN body END) = 'OBJECT' AS is_object FROM f),
p AS (
  SELECT path, committed_at, is_object,
         CASE WHEN is_object AND json_type(CASE WHEN is_object THEN body END, '$.model_name') = 'VARCHAR'
              THEN json_extract_string(CASE WHEN is_object THEN body END, '$.model_name') END AS model_name,
         CASE WHEN is_object AND json_type(CASE WHEN is_object THEN body END, '$.model_version') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract_string(CASE WHEN is_object THEN body END, '$.model_version') AS INTEGER)
              WHEN is_object AND json_type(CASE WHEN is_object THEN body END, '$.model_version') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(CASE WHEN is_object THEN body END, '$.model_version'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(CASE WHEN is_object THEN body END, '$.model_version') AS INTEGER) END AS model_version
  FROM o),
req AS (
  SELECT *, CASE WHEN NOT is_object THEN 'unparsable' WHEN model_name IS NULL OR model_name = '' THEN 'no_name'
                 WHEN model_version IS NULL THEN 'no_version' END AS reason
  FROM p),
valid AS (SELECT path, committed_at, model_name, model_version FROM req WHERE reason IS NULL),
gate AS (
  SELECT valid.path, valid.committed_at, valid.model_name, valid.model_version, v.current_stage,
         coalesce(v.current_stage IN ('None', 'Staging'), false) AS eligible
  FROM valid LEFT JOIN model_versions v ON v.name = valid.model_name AND v.version = valid.model_version),
latest_req AS (
  SELECT model_name, model_version AS requested_version FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY committed_at DESC, path DESC) AS rn FROM valid)
  WHERE rn = 1),
plan AS (
  SELECT l.model_name, l.requested_version,
         (SELECT max(version) FROM model_versions m WHERE m.name = l.model_name AND m.current_stage = 'Production') AS previous_production,
         CASE WHEN v.current_stage IS NULL THEN 'unknown_version' WHEN v.current_stage = 'Production' THEN 'already_production'
              ELSE 'promoted' END AS action
  FROM latest_req l LEFT JOIN model_versions v ON v.name = l.model_name AND v.version = l.requested_version)
