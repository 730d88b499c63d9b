SELECT column_name, text_value, count(*) AS n_rows, count(text_value) OVER (PARTITION BY column_name) AS n_distinct
FROM plastic_samples UNPIVOT INCLUDE NULLS (text_value FOR column_name IN (
  ocean, region, marine_setting, sampling_method, unit, concentration_class_range, concentration_class_text,
  organization,
  full_date, subregion, country, state_name, beach_location, ocean_bottom_depth, beach_point, short_reference,
  long_reference, doi, keywords, accession_no, accession_link, symbology, global_id
))
GROUP BY column_name, text_value
