-- The clean samples, less what identifies no member: half a position or half a class.
SELECT row_number() OVER (ORDER BY sample_id) AS unique_id, * EXCLUDE (sample_id) REPLACE (
  CASE WHEN longitude IS NOT NULL THEN latitude END AS latitude,
  CASE WHEN latitude IS NOT NULL THEN longitude END AS longitude,
  CASE WHEN concentration_class_text IS NOT NULL THEN concentration_class_range END AS concentration_class_range,
  CASE WHEN concentration_class_range IS NOT NULL THEN concentration_class_text END AS concentration_class_text
)
FROM ${clean_samples}
