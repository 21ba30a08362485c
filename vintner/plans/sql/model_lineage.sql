-- uses: tracking
SELECT v.name, v.version, v.current_stage, v.run_id, (f.run_uuid IS NOT NULL) AS run_found, f.parent_run_id,
       par.run_name AS search_name, e.name AS experiment_name, CASE WHEN f.run_uuid IS NOT NULL THEN mse.mse END AS mse
FROM model_versions v
LEFT JOIN r f ON f.run_uuid = v.run_id
LEFT JOIN r par ON par.run_uuid = f.parent_run_id
LEFT JOIN experiments e ON e.experiment_id = f.experiment_id
LEFT JOIN mse ON mse.run_uuid = v.run_id
