-- uses: samples
SELECT 'fixed_acidity' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE fixed_acidity IS NULL) AS n_null,
       count(*) FILTER (WHERE fixed_acidity IS NOT NULL AND n_fixed_acidity IS NULL) AS n_invalid, count(n_fixed_acidity) AS n_valid,
       min(n_fixed_acidity) AS min_value, max(n_fixed_acidity) AS max_value, avg(n_fixed_acidity) AS mean_value FROM ls
UNION ALL
SELECT 'volatile_acidity' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE volatile_acidity IS NULL) AS n_null,
       count(*) FILTER (WHERE volatile_acidity IS NOT NULL AND n_volatile_acidity IS NULL) AS n_invalid, count(n_volatile_acidity) AS n_valid,
       min(n_volatile_acidity) AS min_value, max(n_volatile_acidity) AS max_value, avg(n_volatile_acidity) AS mean_value FROM ls
UNION ALL
SELECT 'citric_acid' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE citric_acid IS NULL) AS n_null,
       count(*) FILTER (WHERE citric_acid IS NOT NULL AND n_citric_acid IS NULL) AS n_invalid, count(n_citric_acid) AS n_valid,
       min(n_citric_acid) AS min_value, max(n_citric_acid) AS max_value, avg(n_citric_acid) AS mean_value FROM ls
UNION ALL
SELECT 'residual_sugar' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE residual_sugar IS NULL) AS n_null,
       count(*) FILTER (WHERE residual_sugar IS NOT NULL AND n_residual_sugar IS NULL) AS n_invalid, count(n_residual_sugar) AS n_valid,
       min(n_residual_sugar) AS min_value, max(n_residual_sugar) AS max_value, avg(n_residual_sugar) AS mean_value FROM ls
UNION ALL
SELECT 'chlorides' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE chlorides IS NULL) AS n_null,
       count(*) FILTER (WHERE chlorides IS NOT NULL AND n_chlorides IS NULL) AS n_invalid, count(n_chlorides) AS n_valid,
       min(n_chlorides) AS min_value, max(n_chlorides) AS max_value, avg(n_chlorides) AS mean_value FROM ls
UNION ALL
SELECT 'free_sulfur_dioxide' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE free_sulfur_dioxide IS NULL) AS n_null,
       count(*) FILTER (WHERE free_sulfur_dioxide IS NOT NULL AND n_free_sulfur_dioxide IS NULL) AS n_invalid, count(n_free_sulfur_dioxide) AS n_valid,
       min(n_free_sulfur_dioxide) AS min_value, max(n_free_sulfur_dioxide) AS max_value, avg(n_free_sulfur_dioxide) AS mean_value FROM ls
UNION ALL
SELECT 'total_sulfur_dioxide' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE total_sulfur_dioxide IS NULL) AS n_null,
       count(*) FILTER (WHERE total_sulfur_dioxide IS NOT NULL AND n_total_sulfur_dioxide IS NULL) AS n_invalid, count(n_total_sulfur_dioxide) AS n_valid,
       min(n_total_sulfur_dioxide) AS min_value, max(n_total_sulfur_dioxide) AS max_value, avg(n_total_sulfur_dioxide) AS mean_value FROM ls
UNION ALL
SELECT 'density' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE density IS NULL) AS n_null,
       count(*) FILTER (WHERE density IS NOT NULL AND n_density IS NULL) AS n_invalid, count(n_density) AS n_valid,
       min(n_density) AS min_value, max(n_density) AS max_value, avg(n_density) AS mean_value FROM ls
UNION ALL
SELECT 'pH' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE pH IS NULL) AS n_null,
       count(*) FILTER (WHERE pH IS NOT NULL AND n_pH IS NULL) AS n_invalid, count(n_pH) AS n_valid,
       min(n_pH) AS min_value, max(n_pH) AS max_value, avg(n_pH) AS mean_value FROM ls
UNION ALL
SELECT 'sulphates' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE sulphates IS NULL) AS n_null,
       count(*) FILTER (WHERE sulphates IS NOT NULL AND n_sulphates IS NULL) AS n_invalid, count(n_sulphates) AS n_valid,
       min(n_sulphates) AS min_value, max(n_sulphates) AS max_value, avg(n_sulphates) AS mean_value FROM ls
UNION ALL
SELECT 'alcohol' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE alcohol IS NULL) AS n_null,
       count(*) FILTER (WHERE alcohol IS NOT NULL AND n_alcohol IS NULL) AS n_invalid, count(n_alcohol) AS n_valid,
       min(n_alcohol) AS min_value, max(n_alcohol) AS max_value, avg(n_alcohol) AS mean_value FROM ls
UNION ALL
SELECT 'quality' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE quality IS NULL) AS n_null,
       count(*) FILTER (WHERE quality IS NOT NULL AND n_quality IS NULL) AS n_invalid, count(n_quality) AS n_valid,
       min(n_quality) AS min_value, max(n_quality) AS max_value, avg(n_quality) AS mean_value FROM ls
