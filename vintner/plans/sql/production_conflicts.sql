SELECT name, count(*) AS n_production, list(version ORDER BY version) AS versions, max(version) AS serving_version
FROM model_versions WHERE current_stage = 'Production' GROUP BY name HAVING count(*) >= 2
