-- uses: samples
SELECT count(*) AS n, avg(abs(y - p)) AS mae FROM pairs
