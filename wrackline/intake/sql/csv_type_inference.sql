-- A record of missing values changes no figure, and lists the fields even of an empty delivery.
WITH sample_csv AS (FROM main.sample_csv UNION ALL SELECT NULL, NULL, ','),
species_csv AS (FROM main.species_csv UNION ALL SELECT NULL, NULL, ',')
SELECT table_name, field_no::INTEGER AS field_no, field_name,
       CASE WHEN count(number) < count(text_value) THEN 'string'
            WHEN bool_and(NOT regexp_matches(text_value, '[.eE]') AND TRY_CAST(text_value AS BIGINT) IS NOT NULL)
                   FILTER (text_value IS NOT NULL) THEN 'bigint'
            ELSE 'double' END AS inferred_type,
       count(text_value) AS n_filled, count(number) AS n_numeric
FROM (
  SELECT 'sample_csv' AS table_name, * FROM ${sample_csv_fields}
  UNION ALL SELECT 'species_csv', * FROM ${species_csv_fields}
)
GROUP BY table_name, field_no, field_name
