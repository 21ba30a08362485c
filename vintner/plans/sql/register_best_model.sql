-- uses: tracking
, e AS (SELECT experiment_id FROM experiments WHERE name = '/Shared/quality/wine-grade/experiments/v1' AND lifecycle_stage = 'active'),
named AS (SELECT r.* FROM r JOIN e USING (experiment_id) WHERE NOT r.is_child AND r.run_name IS NOT NULL),
loss AS (SELECT run_uuid, value AS loss FROM latest WHERE key = 'loss'),
best AS (
  SELECT run_name, run_uuid, row_number() OVER (
    PARTITION BY run_name
    ORDER BY (loss.loss IS NULL OR (CAST(loss.loss AS VARCHAR) ILIKE '%nan%')),
             CASE WHEN loss.loss IS NULL OR (CAST(loss.loss AS VARCHAR) ILIKE '%nan%') THEN NULL ELSE loss.loss END NULLS LAST,
             named.start_time DESC, named.run_uuid) AS place
  FROM named LEFT JOIN loss USING (run_uuid)),
pick AS (
  SELECT run_name FROM named
  WHERE run_name IN (SELECT run_name FROM best WHERE place = 1 AND run_uuid IN (SELECT parent_run_id FROM r WHERE is_child))
  ORDER BY start_time DESC, run_uuid LIMIT 1),
parent AS (
  SELECT named.run_uuid FROM named LEFT JOIN loss USING (run_uuid)
  WHERE named.run_name = (SELECT run_name FROM pick)
  ORDER BY (loss.loss IS NULL OR (CAST(loss.loss AS VARCHAR) ILIKE '%nan%')),
           CASE WHEN loss.loss IS NULL OR (CAST(loss.loss AS VARCHAR) ILIKE '%nan%') THEN NULL ELSE loss.loss END NULLS LAST,
           named.start_time DESC, named.run_uuid
  LIMIT 1),
child AS (
  SELECT r.run_uuid, r.parent_run_id FROM r LEFT JOIN mse USING (run_uuid)
  WHERE r.is_child AND r.parent_run_id = (SELECT run_uuid FROM parent)
  ORDER BY (mse.mse IS NULL OR (CAST(mse.mse AS VARCHAR) ILIKE '%nan%')),
           CASE WHEN mse.mse IS NULL OR (CAST(mse.mse AS VARCHAR) ILIKE '%nan%') THEN NULL ELSE mse.mse END NULLS LAST,
           r.start_time DESC, r.run_uuid
  LIMIT 1)
SELECT 'Wine-Grade-RF-000001' AS name,
       CAST(coalesce((SELECT max(version) FROM model_versions WHERE name = 'Wine-Grade-RF-000001'), 0) + 1 AS INTEGER) AS version,
       'None' AS current_stage, 'runs:/' || child.run_uuid || '/model' AS source, child.run_uuid AS run_id, child.parent_run_id
FROM child
