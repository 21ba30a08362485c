-- uses: releases
, moves AS (
  SELECT model_name AS name, requested_version AS version, 'Production' AS to_stage FROM plan WHERE action = 'promoted'
  UNION ALL
  SELECT model_name, previous_production, 'Archived' FROM plan WHERE action = 'promoted' AND previous_production IS NOT NULL)
SELECT v.name, v.version, v.creation_time, coalesce(moves.to_stage, v.current_stage) AS current_stage, v.source, v.run_id,
       v.status, coalesce(moves.to_stage, v.current_stage) <> v.current_stage AS changed
FROM model_versions v LEFT JOIN moves ON moves.name = v.name AND moves.version = v.version
