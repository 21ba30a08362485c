-- uses: samples
SELECT sample_ref, fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide,
       total_sulfur_dioxide, density, pH, sulphates, alcohol, quality, n_fixed_acidity + n_volatile_acidity AS total_acidity
FROM ls
