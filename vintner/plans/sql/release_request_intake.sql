-- uses: releases
SELECT req.path, req.committed_at, req.model_name, req.model_version, req.reason IS NULL AS valid, req.reason,
       (req.reason IS NULL AND v.current_stage IS NOT NULL) AS known,
       CASE WHEN req.reason IS NULL THEN v.current_stage END AS current_stage
FROM req LEFT JOIN model_versions v ON v.name = req.model_name AND v.version = req.model_version
