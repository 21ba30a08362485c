-- uses: tracking
, c AS (SELECT r.run_uuid, r.parent_run_id, r.start_time, mse.mse AS v,
               (mse.mse IS NULL OR (CAST(mse.mse AS VARCHAR) ILIKE '%nan%')) AS bad FROM r LEFT JOIN mse USING (run_uuid) WHERE r.is_child AND r.parent_run_id IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY parent_run_id ORDER BY bad, CASE WHEN bad THEN NULL ELSE v END ASC NULLS LAST, start_time DESC, run_uuid) AS rn,
                  count(*) OVER (PARTITION BY parent_run_id) AS n_children FROM c)
SELECT parent_run_id, run_uuid, v AS value, n_children FROM ranked WHERE rn = 1
