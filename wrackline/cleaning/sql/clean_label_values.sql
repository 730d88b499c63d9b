-- One row per sample and non-null clean label.
SELECT sample_id, column_name, spelling
FROM ${clean_samples} UNPIVOT (spelling FOR column_name IN (
  ocean, region, marine_setting, sampling_method, unit, concentration_class_range, concentration_class_text,
  organization
))
