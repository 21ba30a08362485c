SELECT * FROM lab_samples WHERE regexp_matches(sample_ref, '[02468]$')
