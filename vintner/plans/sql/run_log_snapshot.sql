-- uses: tracking
, pv AS (
  SELECT run_uuid, map_from_entries(list(struct_pack(k := key, v := CAST(trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)))) AS params
  FROM run_params
  WHERE regexp_full_match(trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  GROUP BY run_uuid),
mv AS (SELECT run_uuid, map_from_entries(list(struct_pack(k := key, v := value))) AS metrics FROM latest GROUP BY run_uuid)
SELECT r.run_uuid AS run_id, r.experiment_id, r.parent_run_id, r.run_name, r.start_time, r.end_time, r.status, r.user_id,
       r.artifact_uri, coalesce(pv.params, MAP {}) AS params, coalesce(mv.metrics, MAP {}) AS metrics
FROM r LEFT JOIN pv USING (run_uuid) LEFT JOIN mv USING (run_uuid)
