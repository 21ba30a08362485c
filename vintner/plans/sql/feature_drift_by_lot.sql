-- uses: samples
, tr AS (SELECT min(n_fixed_acidity) AS lo_fixed_acidity, max(n_fixed_acidity) AS hi_fixed_acidity, avg(n_fixed_acidity) AS mu_fixed_acidity, stddev_pop(n_fixed_acidity) AS sd_fixed_acidity,
  min(n_volatile_acidity) AS lo_volatile_acidity, max(n_volatile_acidity) AS hi_volatile_acidity, avg(n_volatile_acidity) AS mu_volatile_acidity, stddev_pop(n_volatile_acidity) AS sd_volatile_acidity,
  min(n_citric_acid) AS lo_citric_acid, max(n_citric_acid) AS hi_citric_acid, avg(n_citric_acid) AS mu_citric_acid, stddev_pop(n_citric_acid) AS sd_citric_acid,
  min(n_residual_sugar) AS lo_residual_sugar, max(n_residual_sugar) AS hi_residual_sugar, avg(n_residual_sugar) AS mu_residual_sugar, stddev_pop(n_residual_sugar) AS sd_residual_sugar,
  min(n_chlorides) AS lo_chlorides, max(n_chlorides) AS hi_chlorides, avg(n_chlorides) AS mu_chlorides, stddev_pop(n_chlorides) AS sd_chlorides,
  min(n_free_sulfur_dioxide) AS lo_free_sulfur_dioxide, max(n_free_sulfur_dioxide) AS hi_free_sulfur_dioxide, avg(n_free_sulfur_dioxide) AS mu_free_sulfur_dioxide, stddev_pop(n_free_sulfur_dioxide) AS sd_free_sulfur_dioxide,
  min(n_total_sulfur_dioxide) AS lo_total_sulfur_dioxide, max(n_total_sulfur_dioxide) AS hi_total_sulfur_dioxide, avg(n_total_sulfur_dioxide) AS mu_total_sulfur_dioxide, stddev_pop(n_total_sulfur_dioxide) AS sd_total_sulfur_dioxide,
  min(n_density) AS lo_density, max(n_density) AS hi_density, avg(n_density) AS mu_density, stddev_pop(n_density) AS sd_density,
  min(n_pH) AS lo_pH, max(n_pH) AS hi_pH, avg(n_pH) AS mu_pH, stddev_pop(n_pH) AS sd_pH,
  min(n_sulphates) AS lo_sulphates, max(n_sulphates) AS hi_sulphates, avg(n_sulphates) AS mu_sulphates, stddev_pop(n_sulphates) AS sd_sulphates,
  min(n_alcohol) AS lo_alcohol, max(n_alcohol) AS hi_alcohol, avg(n_alcohol) AS mu_alcohol, stddev_pop(n_alcohol) AS sd_alcohol,
  min(n_fixed_acidity + n_volatile_acidity) AS lo_total_acidity, max(n_fixed_acidity + n_volatile_acidity) AS hi_total_acidity, avg(n_fixed_acidity + n_volatile_acidity) AS mu_total_acidity, stddev_pop(n_fixed_acidity + n_volatile_acidity) AS sd_total_acidity FROM ls WHERE n_fixed_acidity IS NOT NULL AND n_volatile_acidity IS NOT NULL AND n_citric_acid IS NOT NULL AND n_residual_sugar IS NOT NULL AND n_chlorides IS NOT NULL AND n_free_sulfur_dioxide IS NOT NULL AND n_total_sulfur_dioxide IS NOT NULL AND n_density IS NOT NULL AND n_pH IS NOT NULL AND n_sulphates IS NOT NULL AND n_alcohol IS NOT NULL AND n_quality IS NOT NULL)
SELECT lot_code, 'fixed_acidity' AS feature, count(n_fixed_acidity) AS n_values, avg(n_fixed_acidity) AS lot_mean, any_value(mu_fixed_acidity) AS train_mean,
       CASE WHEN any_value(sd_fixed_acidity) > 0 THEN (avg(n_fixed_acidity) - any_value(mu_fixed_acidity)) / any_value(sd_fixed_acidity) END AS shift_sd,
       CASE WHEN count(n_fixed_acidity) > 0 THEN count(*) FILTER (WHERE n_fixed_acidity < lo_fixed_acidity OR n_fixed_acidity > hi_fixed_acidity) / count(n_fixed_acidity) END AS share_outside
FROM sb, tr GROUP BY lot_code
UNION ALL
SELECT lot_code, 'volatile_acidity' AS feature, count(n_volatile_acidity) AS n_values, avg(n_volatile_acidity) AS lot_mean, any_value(mu_volatile_acidity) AS train_mean,
       CASE WHEN any_value(sd_volatile_acidity) > 0 THEN (avg(n_volatile_acidity) - any_value(mu_volatile_acidity)) / any_value(sd_volatile_acidity) END AS shift_sd,
       CASE WHEN count(n_volatile_acidity) > 0 THEN count(*) FILTER (WHERE n_volatile_acidity < lo_volatile_acidity OR n_volatile_acidity > hi_volatile_acidity) / count(n_volatile_acidity) END AS share_outside
FROM sb, tr GROUP BY lot_code
UNION ALL
SELECT lot_code, 'citric_acid' AS feature, count(n_citric_acid) AS n_values, avg(n_citric_acid) AS lot_mean, any_value(mu_citric_acid) AS train_mean,
       CASE WHEN any_value(sd_citric_acid) > 0 THEN (avg(n_citric_acid) - any_value(mu_citric_acid)) / any_value(sd_citric_acid) END AS shift_sd,
       CASE WHEN count(n_citric_acid) > 0 THEN count(*) FILTER (WHERE n_citric_acid < lo_citric_acid OR n_citric_acid > hi_citric_acid) / count(n_citric_acid) END AS share_outside
FROM sb, tr GROUP BY lot_code
UNION ALL
SELECT lot_code, 'residual_sugar' AS feature, count(n_residual_sugar) AS n_values, avg(n_residual_sugar) AS lot_mean, any_value(mu_residual_sugar) AS train_mean,
       CASE WHEN any_value(sd_residual_sugar) > 0 THEN (avg(n_residual_sugar) - any_value(mu_residual_sugar)) / any_value(sd_residual_sugar) END AS shift_sd,
       CASE WHEN count(n_residual_sugar) > 0 THEN count(*) FILTER (WHERE n_residual_sugar < lo_residual_sugar OR n_residual_sugar > hi_residual_sugar) / count(n_residual_sugar) END AS share_outside
FROM sb, tr GROUP BY lot_code
UNION ALL
SELECT lot_code, 'chlorides' AS feature, count(n_chlorides) AS n_values, avg(n_chlorides) AS lot_mean, any_value(mu_chlorides) AS train_mean,
       CASE WHEN any_value(sd_chlorides) > 0 THEN (avg(n_chlorides) - any_value(mu_chlorides)) / any_value(sd_chlorides) END AS shift_sd,
       CASE WHEN count(n_chlorides) > 0 THEN count(*) FILTER (WHERE n_chlorides < lo_chlorides OR n_chlorides > hi_chlorides) / count(n_chlorides) END AS share_outside
FROM sb, tr GROUP BY lot_code
UNION ALL
SELECT lot_code, 'free_sulfur_dioxide' AS feature, count(n_free_sulfur_dioxide) AS n_values, avg(n_free_sulfur_dioxide) AS lot_mean, any_value(mu_free_sulfur_dioxide) AS train_mean,
       CASE WHEN any_value(sd_free_sulfur_dioxide) > 0 THEN (avg(n_free_sulfur_dioxide) - any_value(mu_free_sulfur_dioxide)) / any_value(sd_free_sulfur_dioxide) END AS shift_sd,
       CASE WHEN count(n_free_sulfur_dioxide) > 0 THEN count(*) FILTER (WHERE n_free_sulfur_dioxide < lo_free_sulfur_dioxide OR n_free_sulfur_dioxide > hi_free_sulfur_dioxide) / count(n_free_sulfur_dioxide) END AS share_outside
FROM sb, tr GROUP BY lot_code
UNION ALL
SELECT lot_code, 'total_sulfur_dioxide' AS feature, count(n_total_sulfur_dioxide) AS n_values, avg(n_total_sulfur_dioxide) AS lot_mean, any_value(mu_total_sulfur_dioxide) AS train_mean,
       CASE WHEN any_value(sd_total_sulfur_dioxide) > 0 THEN (avg(n_total_sulfur_dioxide) - any_value(mu_total_sulfur_dioxide)) / any_value(sd_total_sulfur_dioxide) END AS shift_sd,
       CASE WHEN count(n_total_sulfur_dioxide) > 0 THEN count(*) FILTER (WHERE n_total_sulfur_dioxide < lo_total_sulfur_dioxide OR n_total_sulfur_dioxide > hi_total_sulfur_dioxide) / count(n_total_sulfur_dioxide) END AS share_outside
FROM sb, tr GROUP BY lot_code
UNION ALL
SELECT lot_code, 'density' AS feature, count(n_density) AS n_values, avg(n_density) AS lot_mean, any_value(mu_density) AS train_mean,
       CASE WHEN any_value(sd_density) > 0 THEN (avg(n_density) - any_value(mu_density)) / any_value(sd_density) END AS shift_sd,
       CASE WHEN count(n_density) > 0 THEN count(*) FILTER (WHERE n_density < lo_density OR n_density > hi_density) / count(n_density) END AS share_outside
FROM sb, tr GROUP BY lot_code
UNION ALL
SELECT lot_code, 'pH' AS feature, count(n_pH) AS n_values, avg(n_pH) AS lot_mean, any_value(mu_pH) AS train_mean,
       CASE WHEN any_value(sd_pH) > 0 THEN (avg(n_pH) - any_value(mu_pH)) / any_value(sd_pH) END AS shift_sd,
       CASE WHEN count(n_pH) > 0 THEN count(*) FILTER (WHERE n_pH < lo_pH OR n_pH > hi_pH) / count(n_pH) END AS share_outside
FROM sb, tr GROUP BY lot_code
UNION ALL
SELECT lot_code, 'sulphates' AS feature, count(n_sulphates) AS n_values, avg(n_sulphates) AS lot_mean, any_value(mu_sulphates) AS train_mean,
       CASE WHEN any_value(sd_sulphates) > 0 THEN (avg(n_sulphates) - any_value(mu_sulphates)) / any_value(sd_sulphates) END AS shift_sd,
       CASE WHEN count(n_sulphates) > 0 THEN count(*) FILTER (WHERE n_sulphates < lo_sulphates OR n_sulphates > hi_sulphates) / count(n_sulphates) END AS share_outside
FROM sb, tr GROUP BY lot_code
UNION ALL
SELECT lot_code, 'alcohol' AS feature, count(n_alcohol) AS n_values, avg(n_alcohol) AS lot_mean, any_value(mu_alcohol) AS train_mean,
       CASE WHEN any_value(sd_alcohol) > 0 THEN (avg(n_alcohol) - any_value(mu_alcohol)) / any_value(sd_alcohol) END AS shift_sd,
       CASE WHEN count(n_alcohol) > 0 THEN count(*) FILTER (WHERE n_alcohol < lo_alcohol OR n_alcohol > hi_alcohol) / count(n_alcohol) END AS share_outside
FROM sb, tr GROUP BY lot_code
UNION ALL
SELECT lot_code, 'total_acidity' AS feature, count(CASE WHEN NOT (CAST(total_acidity AS VARCHAR) ILIKE '%nan%') THEN total_acidity END) AS n_values, avg(CASE WHEN NOT (CAST(total_acidity AS VARCHAR) ILIKE '%nan%') THEN total_acidity END) AS lot_mean, any_value(mu_total_acidity) AS train_mean,
       CASE WHEN any_value(sd_total_acidity) > 0 THEN (avg(CASE WHEN NOT (CAST(total_acidity AS VARCHAR) ILIKE '%nan%') THEN total_acidity END) - any_value(mu_total_acidity)) / any_value(sd_total_acidity) END AS shift_sd,
       CASE WHEN count(CASE WHEN NOT (CAST(total_acidity AS VARCHAR) ILIKE '%nan%') THEN total_acidity END) > 0 THEN count(*) FILTER (WHERE CASE WHEN NOT (CAST(total_acidity AS VARCHAR) ILIKE '%nan%') THEN total_acidity END < lo_total_acidity OR CASE WHEN NOT (CAST(total_acidity AS VARCHAR) ILIKE '%nan%') THEN total_acidity END > hi_total_acidity) / count(CASE WHEN NOT (CAST(total_acidity AS VARCHAR) ILIKE '%nan%') THEN total_acidity END) END AS share_outside
FROM sb, tr GROUP BY lot_code
