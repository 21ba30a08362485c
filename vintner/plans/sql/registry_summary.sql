SELECT name, count(*) AS n_versions, max(version) AS latest_version,
       count(*) FILTER (WHERE current_stage = 'None') AS n_none, count(*) FILTER (WHERE current_stage = 'Staging') AS n_staging,
       count(*) FILTER (WHERE current_stage = 'Production') AS n_production, count(*) FILTER (WHERE current_stage = 'Archived') AS n_archived,
       max(version) FILTER (WHERE current_stage = 'Production') AS serving_version,
       count(*) FILTER (WHERE status = 'READY') AS n_ready, max(last_updated_time) AS last_updated
FROM model_versions GROUP BY name
