-- uses: samples
SELECT y AS grade, count(*) AS n, avg(p) AS mean_prediction, avg((y - p) * (y - p)) AS mse, avg(abs(y - p)) AS mae,
       avg(p - y) AS bias
FROM pairs GROUP BY y
