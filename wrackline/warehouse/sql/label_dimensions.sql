WITH members AS (
  SELECT 'dim_' || column_name AS dim_name, spelling AS label_text, NULL AS class_range
  FROM ${clean_label_values}
  WHERE column_name NOT LIKE 'concentration%'
  UNION
  SELECT 'dim_concentration_class', concentration_class_text, concentration_class_range
  FROM ${clean_samples}
  WHERE concentration_class_text IS NOT NULL AND concentration_class_range IS NOT NULL
)
SELECT dim_name, row_number() OVER (PARTITION BY dim_name ORDER BY class_range, label_text) AS member_id,
       label_text, class_range
FROM members
