-- uses: tracking
, j AS (SELECT v.name, v.version, v.current_stage, mse.mse FROM model_versions v
        LEFT JOIN (SELECT mse.* FROM mse JOIN runs USING (run_uuid) WHERE runs.lifecycle_stage = 'active') mse ON mse.run_uuid = v.run_id)
SELECT name, version, current_stage, mse,
       CAST(row_number() OVER (PARTITION BY name ORDER BY (mse IS NULL OR (CAST(mse AS VARCHAR) ILIKE '%nan%')), CASE WHEN mse IS NULL OR (CAST(mse AS VARCHAR) ILIKE '%nan%') THEN NULL ELSE mse END NULLS LAST, version DESC) AS INTEGER) AS rank
FROM j
