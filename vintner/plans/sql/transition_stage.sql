-- uses: releases
, hit AS (SELECT DISTINCT model_name, model_version FROM gate WHERE eligible)
SELECT v.name, v.version, v.current_stage AS previous_stage,
       CASE WHEN hit.model_name IS NOT NULL THEN 'Staging' ELSE v.current_stage END AS current_stage,
       (hit.model_name IS NOT NULL AND v.current_stage <> 'Staging') AS changed
FROM model_versions v LEFT JOIN hit ON hit.model_name = v.name AND hit.model_version = v.version
