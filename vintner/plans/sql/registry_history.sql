WITH times AS (SELECT DISTINCT written_at FROM registry_states),
versions AS (SELECT DISTINCT name, version FROM registry_states),
grid AS (
  SELECT v.name, v.version, t.written_at, s.current_stage
  FROM versions v CROSS JOIN times t
  LEFT JOIN (SELECT DISTINCT * FROM registry_states) s
    ON s.name = v.name AND s.version = v.version AND s.written_at = t.written_at),
steps AS (
  SELECT *, lag(current_stage) OVER (PARTITION BY name, version ORDER BY written_at) AS previous_stage FROM grid),
serving AS (
  SELECT name, written_at, max(version) AS serving_version FROM registry_states
  WHERE current_stage = 'Production' GROUP BY ALL)
SELECT s.name, s.version, s.written_at AS changed_at, s.previous_stage, s.current_stage,
  lead(s.written_at) OVER (PARTITION BY s.name, s.version ORDER BY s.written_at) AS held_until, serving.serving_version
FROM steps s LEFT JOIN serving ON serving.name = s.name AND serving.written_at = s.written_at
WHERE s.previous_stage IS DISTINCT FROM s.current_stage
