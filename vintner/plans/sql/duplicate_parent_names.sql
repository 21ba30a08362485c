-- uses: tracking
SELECT experiment_id, run_name, count(*) AS n_runs, min(start_time) AS first_start, max(start_time) AS last_start
FROM r WHERE NOT is_child AND run_name IS NOT NULL GROUP BY experiment_id, run_name HAVING count(*) >= 2
