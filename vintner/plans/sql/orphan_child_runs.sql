-- uses: tracking
SELECT r.run_uuid, r.parent_run_id, CASE WHEN p.run_uuid IS NULL THEN 'missing' ELSE 'deleted' END AS parent_state
FROM r LEFT JOIN runs p ON p.run_uuid = r.parent_run_id
WHERE r.is_child AND (p.run_uuid IS NULL OR p.lifecycle_stage <> 'active')
