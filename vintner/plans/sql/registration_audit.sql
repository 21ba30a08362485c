-- uses: tracking
, ranked AS (
  SELECT r.run_uuid, r.parent_run_id, mse.mse,
    count(*) OVER (PARTITION BY r.parent_run_id) AS n_trials,
    row_number() OVER (PARTITION BY r.parent_run_id ORDER BY
      (mse.mse IS NULL OR CAST(mse.mse AS VARCHAR) ILIKE '%nan%'), CASE WHEN CAST(mse.mse AS VARCHAR) NOT ILIKE '%nan%' THEN mse.mse END,
      r.start_time DESC, r.run_uuid)::INTEGER AS trial_rank
  FROM r LEFT JOIN mse USING (run_uuid) WHERE r.parent_run_id IS NOT NULL)
SELECT v.name, v.version, v.current_stage, v.run_id, t.parent_run_id, t.mse, t.n_trials, t.trial_rank,
  b.run_uuid AS best_run_id, b.mse AS best_mse, t.trial_rank = 1 AS was_best
FROM model_versions v JOIN ranked t ON t.run_uuid = v.run_id
JOIN ranked b ON b.parent_run_id = t.parent_run_id AND b.trial_rank = 1
