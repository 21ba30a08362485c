SELECT v.name, v.version, v.run_id, v.current_stage,
       CASE WHEN v.run_id IS NULL THEN 'no_run_id' WHEN r.run_uuid IS NULL THEN 'missing_run' ELSE 'deleted_run' END AS problem
FROM model_versions v LEFT JOIN runs r ON r.run_uuid = v.run_id
WHERE v.run_id IS NULL OR r.run_uuid IS NULL OR r.lifecycle_stage = 'deleted'
