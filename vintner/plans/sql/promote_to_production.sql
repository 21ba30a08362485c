-- uses: releases
SELECT model_name, requested_version, previous_production, action,
       CASE WHEN action = 'promoted' THEN previous_production END AS archived_version
FROM plan
