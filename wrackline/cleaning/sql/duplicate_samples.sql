SELECT sample_id, min(sample_id) OVER copies AS first_sample_id, count(*) OVER copies AS n_in_group
FROM ${clean_samples}
WINDOW copies AS (PARTITION BY latitude, longitude, ocean, region, marine_setting, sampling_method, unit,
       concentration_class_range, concentration_class_text, organization, full_date, measurement, water_sample_depth)
QUALIFY n_in_group > 1
