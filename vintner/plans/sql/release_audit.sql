-- uses: releases
, latest AS (
  SELECT path FROM (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY committed_at DESC, path DESC) AS rn FROM valid)
  WHERE rn = 1)
SELECT req.path, req.committed_at, req.model_name, req.model_version, req.reason IS NULL AS valid, req.reason,
       CASE WHEN req.reason IS NULL THEN v.current_stage END AS current_stage,
       (req.reason IS NULL AND coalesce(v.current_stage IN ('None', 'Staging'), false)) AS eligible,
       (latest.path IS NOT NULL) AS latest,
       CASE WHEN req.reason IS NOT NULL THEN NULL WHEN latest.path IS NOT NULL THEN plan.action ELSE 'superseded' END AS promotion
FROM req
LEFT JOIN model_versions v ON v.name = req.model_name AND v.version = req.model_version
LEFT JOIN latest ON latest.path = req.path
LEFT JOIN plan ON plan.model_name = req.model_name
