SELECT DISTINCT sample_ref, CAST(concat('0x', substr(md5(concat('42:', sample_ref)), 1, 8)) AS BIGINT) < 1073741824 AS is_test
FROM lab_samples
