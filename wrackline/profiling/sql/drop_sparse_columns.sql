SELECT column_name, n_rows - n_filled AS n_missing,
       column_name IN (
         'sample_id', 'latitude', 'longitude', 'ocean', 'region', 'marine_setting', 'sampling_method', 'unit',
         'concentration_class_range', 'concentration_class_text', 'organization', 'full_date', 'measurement',
         'water_sample_depth'
       ) AS is_required,
       NOT is_required AND n_missing > 10000 AS is_dropped
FROM ${profile_columns}
WHERE table_name = 'plastic_samples'
