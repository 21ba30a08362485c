-- uses: releases
SELECT path, model_name, model_version, current_stage, eligible,
       CASE WHEN eligible THEN NULL WHEN current_stage IS NULL THEN 'unknown_version'
            WHEN current_stage = 'Production' THEN 'in_production' WHEN current_stage = 'Archived' THEN 'archived'
            ELSE 'bad_stage' END AS reason
FROM gate
