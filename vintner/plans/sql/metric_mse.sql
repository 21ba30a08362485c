-- uses: samples
SELECT count(*) AS n, avg((y - p) * (y - p)) AS mse FROM pairs
