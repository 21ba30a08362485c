-- uses: samples
SELECT sample_ref, lot_code, received_at, bad_columns FROM (
  SELECT sample_ref, lot_code, received_at, list_filter([CASE WHEN n_fixed_acidity IS NULL THEN 'fixed_acidity' END, CASE WHEN n_volatile_acidity IS NULL THEN 'volatile_acidity' END, CASE WHEN n_citric_acid IS NULL THEN 'citric_acid' END, CASE WHEN n_residual_sugar IS NULL THEN 'residual_sugar' END, CASE WHEN n_chlorides IS NULL THEN 'chlorides' END, CASE WHEN n_free_sulfur_dioxide IS NULL THEN 'free_sulfur_dioxide' END, CASE WHEN n_total_sulfur_dioxide IS NULL THEN 'total_sulfur_dioxide' END, CASE WHEN n_density IS NULL THEN 'density' END, CASE WHEN n_pH IS NULL THEN 'pH' END, CASE WHEN n_sulphates IS NULL THEN 'sulphates' END, CASE WHEN n_alcohol IS NULL THEN 'alcohol' END, CASE WHEN NOT ok_total_acidity THEN 'total_acidity' END], lambda x: x IS NOT NULL) AS bad_columns FROM sb)
WHERE len(bad_columns) > 0
