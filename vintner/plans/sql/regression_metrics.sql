-- uses: samples
SELECT side, count(*) AS n, avg((y - p) * (y - p)) AS mse, avg(abs(y - p)) AS mae,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN sum((y - m) * (y - m)) = 0 THEN CASE WHEN sum((y - p) * (y - p)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((y - p) * (y - p)) / sum((y - m) * (y - m)) END AS r2
FROM (SELECT *, avg(y) OVER (PARTITION BY side) AS m FROM (
        SELECT y, p, CASE WHEN CAST(concat('0x', substr(md5(concat('42:', sample_ref)), 1, 8)) AS BIGINT) < 1073741824
                          THEN 'test' ELSE 'train' END AS side FROM pairs))
GROUP BY side
