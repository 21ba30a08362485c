WITH g AS (SELECT *, count(*) AS c FROM lab_samples GROUP BY ALL)
SELECT sample_ref, sum(c)::BIGINT AS n_rows, count(*) AS n_versions, count(*) > 1 AS conflicting
FROM g GROUP BY sample_ref HAVING sum(c) >= 2
