SELECT name, current_stage AS stage, max(version) AS version, count(*) AS n_versions FROM model_versions GROUP BY name, current_stage
