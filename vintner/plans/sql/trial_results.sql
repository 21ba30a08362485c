-- uses: tracking
, mm AS (SELECT run_uuid, max(value) FILTER (WHERE key = 'mse') AS mse, max(value) FILTER (WHERE key = 'mae') AS mae,
                max(value) FILTER (WHERE key = 'r2') AS r2 FROM latest GROUP BY run_uuid)
SELECT r.run_uuid, r.parent_run_id, r.experiment_id, r.status, r.start_time, p.num_trees, p.min_leaf_size, p.max_depth,
       mm.mse, mm.mae, mm.r2
FROM r LEFT JOIN mm USING (run_uuid) LEFT JOIN params p USING (run_uuid) WHERE r.is_child
