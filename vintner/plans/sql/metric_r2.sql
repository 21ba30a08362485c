-- uses: samples
SELECT count(*) AS n,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN sum((y - m) * (y - m)) = 0 THEN CASE WHEN sum((y - p) * (y - p)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((y - p) * (y - p)) / sum((y - m) * (y - m)) END AS r2
FROM (SELECT y, p, avg(y) OVER () AS m FROM pairs)
