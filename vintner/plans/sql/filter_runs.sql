-- uses: tracking
, e AS (SELECT experiment_id FROM experiments WHERE name = '/Shared/quality/wine-grade/experiments/v1' AND lifecycle_stage = 'active'),
named AS (SELECT r.* FROM r JOIN e USING (experiment_id) WHERE NOT r.is_child AND r.run_name IS NOT NULL),
pick AS (SELECT run_name FROM named ORDER BY start_time DESC, run_uuid LIMIT 1),
parents AS (SELECT * FROM named WHERE run_name = (SELECT run_name FROM pick))
SELECT run_uuid, parent_run_id, run_name, status, start_time, true AS is_parent FROM parents
UNION ALL
SELECT run_uuid, parent_run_id, run_name, status, start_time, false AS is_parent FROM r
WHERE is_child AND parent_run_id IN (SELECT run_uuid FROM parents)
