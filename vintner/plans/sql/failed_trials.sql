-- uses: tracking
SELECT r.parent_run_id, r.run_uuid, r.status, CASE WHEN mse.mse IS NULL THEN 'no_metric' ELSE 'nan' END AS reason
FROM r LEFT JOIN mse USING (run_uuid) WHERE r.is_child AND (mse.mse IS NULL OR (CAST(mse.mse AS VARCHAR) ILIKE '%nan%'))
