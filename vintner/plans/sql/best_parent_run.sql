-- uses: tracking
, loss AS (SELECT run_uuid, value AS loss FROM latest WHERE key = 'loss'),
p AS (SELECT r.experiment_id, r.run_name, r.run_uuid, r.start_time, loss.loss,
             (loss.loss IS NULL OR (CAST(loss.loss AS VARCHAR) ILIKE '%nan%')) AS bad
      FROM r LEFT JOIN loss USING (run_uuid) WHERE NOT r.is_child AND r.run_name IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY experiment_id, run_name ORDER BY bad, CASE WHEN bad THEN NULL ELSE loss END ASC NULLS LAST, start_time DESC, run_uuid) AS rn,
                  count(*) OVER (PARTITION BY experiment_id, run_name) AS n_candidates FROM p)
SELECT experiment_id, run_name, run_uuid, loss, n_candidates FROM ranked WHERE rn = 1
