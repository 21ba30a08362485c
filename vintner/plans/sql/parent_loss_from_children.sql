-- uses: tracking
, c AS (SELECT r.parent_run_id, mse.mse FROM r LEFT JOIN mse USING (run_uuid) WHERE r.is_child AND r.parent_run_id IS NOT NULL)
SELECT c.parent_run_id, count(*) AS n_children, count(*) FILTER (WHERE c.mse IS NOT NULL AND NOT (CAST(c.mse AS VARCHAR) ILIKE '%nan%')) AS n_with_mse,
       min(c.mse) FILTER (WHERE c.mse IS NOT NULL AND NOT (CAST(c.mse AS VARCHAR) ILIKE '%nan%')) AS loss,
       (SELECT l.value FROM latest l WHERE l.run_uuid = c.parent_run_id AND l.key = 'loss') AS logged_loss
FROM c WHERE c.parent_run_id IN (SELECT run_uuid FROM r WHERE NOT r.is_child) GROUP BY c.parent_run_id
