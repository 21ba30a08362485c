-- uses: tracking
, c AS (SELECT r.parent_run_id, r.run_uuid, r.start_time, mse.mse FROM r JOIN mse USING (run_uuid)
        WHERE r.is_child AND NOT (CAST(mse.mse AS VARCHAR) ILIKE '%nan%'))
SELECT parent_run_id, run_uuid, start_time,
       CAST(row_number() OVER (PARTITION BY parent_run_id ORDER BY start_time, run_uuid) AS INTEGER) AS trial_order, mse,
       min(mse) OVER (PARTITION BY parent_run_id ORDER BY start_time, run_uuid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far
FROM c
