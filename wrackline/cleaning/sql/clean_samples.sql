WITH raw AS (FROM plastic_samples)
SELECT sample_id, latitude, longitude, ocean, region, marine_setting, sampling_method, unit,
       concentration_class_range, concentration_class_text, organization, full_date, measurement, water_sample_depth
FROM ${cleaned_raw}
