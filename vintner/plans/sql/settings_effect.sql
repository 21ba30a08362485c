-- uses: tracking
, t AS (SELECT p.num_trees, p.min_leaf_size, p.max_depth, mse.mse FROM r JOIN mse USING (run_uuid) LEFT JOIN params p USING (run_uuid)
        WHERE r.is_child AND NOT (CAST(mse.mse AS VARCHAR) ILIKE '%nan%')),
long AS (SELECT 'num_trees' AS setting, num_trees AS value, mse FROM t UNION ALL
         SELECT 'min_leaf_size', min_leaf_size, mse FROM t UNION ALL
         SELECT 'max_depth', max_depth, mse FROM t)
SELECT setting, value, count(*) AS n_trials, avg(mse) AS mean_mse, min(mse) AS best_mse FROM long WHERE value IS NOT NULL GROUP BY setting, value
