SELECT * FROM lab_samples
