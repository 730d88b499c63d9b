SELECT column_name, raw_value, spelling AS clean_value, count(*) AS n_rows
FROM plastic_samples UNPIVOT (raw_value FOR column_name IN (
  ocean, region, marine_setting, sampling_method, unit, concentration_class_range, concentration_class_text,
  organization
))
LEFT JOIN ${clean_label_values} USING (sample_id, column_name)
GROUP BY ALL
