WITH labels AS MATERIALIZED ${label_dimensions},
label_columns (table_name, names) AS (VALUES
  ('dim_ocean', ['ocean_id', 'ocean']),
  ('dim_region', ['region_id', 'region']),
  ('dim_marine_setting', ['marine_setting_id', 'marine_setting']),
  ('dim_sampling_method', ['method_id', 'sampling_method']),
  ('dim_unit', ['unit_id', 'unit']),
  ('dim_organization', ['organization_id', 'organization']),
  ('dim_concentration_class', ['concentration_id', 'concentration_class_range', 'concentration_class_text'])
),
others AS (
  SELECT 'dim_location' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM ${dim_location}
  UNION ALL BY NAME SELECT 'dim_date' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM ${dim_date}
  UNION ALL BY NAME SELECT 'fact_microplastics' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM ${build_star}
  UNION ALL BY NAME SELECT 'fact_species' AS table_name, count(*) AS n_rows, count(*) AS species_id, count(COLUMNS(*))
                    FROM ${species_fact_rows}
)
SELECT table_name, column_name, n_rows, n_filled
FROM (UNPIVOT others ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE n_filled)
UNION ALL
SELECT table_name, unnest(names), n, n
FROM (SELECT *, (SELECT count(*) FROM labels WHERE dim_name = table_name) AS n FROM label_columns)
