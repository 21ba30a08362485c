-- uses: samples
SELECT lot_code, count(*) AS n_rows, count(DISTINCT sample_ref) AS n_samples,
       count(*) FILTER (WHERE n_fixed_acidity IS NULL OR n_volatile_acidity IS NULL OR n_citric_acid IS NULL OR n_residual_sugar IS NULL OR n_chlorides IS NULL OR n_free_sulfur_dioxide IS NULL OR n_total_sulfur_dioxide IS NULL OR n_density IS NULL OR n_pH IS NULL OR n_sulphates IS NULL OR n_alcohol IS NULL OR NOT ok_total_acidity) AS n_unscorable,
       min(measured_at) AS first_measured, max(received_at) AS last_received,
       max(CAST(floor((epoch_us(received_at) - epoch_us(measured_at)) / 1000000.0) AS BIGINT)) AS max_delay_seconds
FROM sb GROUP BY lot_code
