-- uses: samples
SELECT sample_ref, [n_fixed_acidity, n_volatile_acidity, n_citric_acid, n_residual_sugar, n_chlorides, n_free_sulfur_dioxide, n_total_sulfur_dioxide, n_density, n_pH, n_sulphates, n_alcohol, n_fixed_acidity + n_volatile_acidity]::DOUBLE[] AS features, n_quality AS label FROM ls WHERE n_fixed_acidity IS NOT NULL AND n_volatile_acidity IS NOT NULL AND n_citric_acid IS NOT NULL AND n_residual_sugar IS NOT NULL AND n_chlorides IS NOT NULL AND n_free_sulfur_dioxide IS NOT NULL AND n_total_sulfur_dioxide IS NOT NULL AND n_density IS NOT NULL AND n_pH IS NOT NULL AND n_sulphates IS NOT NULL AND n_alcohol IS NOT NULL AND n_quality IS NOT NULL
