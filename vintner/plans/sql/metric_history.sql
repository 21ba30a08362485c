-- uses: tracking
SELECT run_uuid, key, count(*) AS n_logs, count(*) FILTER (WHERE (CAST(value AS VARCHAR) ILIKE '%nan%')) AS n_nan,
       min(value) FILTER (WHERE NOT (CAST(value AS VARCHAR) ILIKE '%nan%')) AS min_value, max(value) FILTER (WHERE NOT (CAST(value AS VARCHAR) ILIKE '%nan%')) AS max_value,
       min(logged_at) AS first_logged, max(logged_at) AS last_logged,
       (SELECT l.value FROM latest l WHERE l.run_uuid = m.run_uuid AND l.key = m.key) AS latest_value
FROM run_metrics m GROUP BY run_uuid, key
