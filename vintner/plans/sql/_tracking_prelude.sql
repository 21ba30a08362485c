WITH tags AS (SELECT DISTINCT run_uuid, key, value FROM run_tags),
links AS (
  SELECT run_uuid,
         max(CASE WHEN key = 'mlflow.runName' THEN value END) AS run_name,
         max(CASE WHEN key = 'mlflow.parentRunId' THEN value END) AS parent_run_id,
         bool_or(key = 'mlflow.parentRunId') AS is_child
  FROM tags WHERE key IN ('mlflow.runName', 'mlflow.parentRunId') GROUP BY run_uuid),
r AS (
  SELECT runs.*, links.run_name, links.parent_run_id, coalesce(links.is_child, false) AS is_child
  FROM runs LEFT JOIN links USING (run_uuid) WHERE runs.lifecycle_stage = 'active'),
latest AS (
  SELECT run_uuid, key, value, step, logged_at, n_logs FROM (
    SELECT *, row_number() OVER (PARTITION BY run_uuid, key ORDER BY step DESC, logged_at DESC, value DESC) AS rn,
           count(*) OVER (PARTITION BY run_uuid, key) AS n_logs
    FROM run_metrics) WHERE rn = 1),
mse AS (SELECT run_uuid, value AS mse FROM latest WHERE key = 'mse'),
params AS (
  SELECT run_uuid,
    max(CASE WHEN key = 'n_estimators' AND regexp_full_match(trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(CAST(trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)) END)::INTEGER AS num_trees,
    max(CASE WHEN key = 'min_samples_leaf' AND regexp_full_match(trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(CAST(trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)) END)::INTEGER AS min_leaf_size,
    max(CASE WHEN key = 'max_depth' AND regexp_full_match(trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(CAST(trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)) END)::INTEGER AS max_depth
  FROM run_params GROUP BY run_uuid)
