-- uses: tracking
, agg AS (SELECT r.experiment_id, count(*) AS n_runs, count(*) FILTER (WHERE NOT r.is_child) AS n_parents,
                 count(*) FILTER (WHERE r.is_child) AS n_children, count(*) FILTER (WHERE r.status = 'FINISHED') AS n_finished,
                 count(*) FILTER (WHERE r.status = 'FAILED') AS n_failed,
                 min(mse.mse) FILTER (WHERE r.is_child AND mse.mse IS NOT NULL AND NOT (CAST(mse.mse AS VARCHAR) ILIKE '%nan%')) AS best_mse,
                 max(r.start_time) AS last_start
          FROM r LEFT JOIN mse USING (run_uuid) GROUP BY r.experiment_id)
SELECT e.experiment_id, e.name, e.lifecycle_stage, coalesce(n_runs, 0) AS n_runs, coalesce(n_parents, 0) AS n_parents,
       coalesce(n_children, 0) AS n_children, coalesce(n_finished, 0) AS n_finished, coalesce(n_failed, 0) AS n_failed,
       best_mse, last_start
FROM experiments e LEFT JOIN agg USING (experiment_id)
