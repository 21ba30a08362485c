-- uses: tracking
, c AS (SELECT r.experiment_id, r.run_uuid, r.parent_run_id, r.start_time, mse.mse FROM r JOIN mse USING (run_uuid)
        WHERE r.is_child AND NOT (CAST(mse.mse AS VARCHAR) ILIKE '%nan%')),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY experiment_id ORDER BY mse, start_time DESC, run_uuid) AS INTEGER) AS rank FROM c)
SELECT ranked.experiment_id, ranked.rank, ranked.run_uuid, ranked.parent_run_id, ranked.mse, p.num_trees, p.min_leaf_size, p.max_depth
FROM ranked LEFT JOIN params p USING (run_uuid) WHERE ranked.rank <= 5
