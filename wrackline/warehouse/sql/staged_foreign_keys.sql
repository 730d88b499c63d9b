-- One row per staged fact row and foreign key.
WITH ids AS (
  FROM (SELECT 'fact_microplastics' AS table_name, row_number() OVER () AS row_no, unique_id AS row_key, *
        FROM staged_sample_facts)
  UNPIVOT INCLUDE NULLS (id FOR column_name IN (
    location_id, region_id, ocean_id, marine_setting_id, method_id, unit_id, concentration_id, date_id, organization_id
  ))
  UNION ALL BY NAME
  SELECT 'fact_species' AS table_name, row_number() OVER () AS row_no, species_id AS row_key, batch_id,
         'location_id' AS column_name, location_id AS id
  FROM staged_species_facts
)
SELECT table_name, row_no, row_key, batch_id, ids.column_name, ids.id, ids.id IS NOT NULL AND m.id IS NULL AS is_orphan
FROM ids LEFT JOIN ${staged_members} m ON m.column_name = ids.column_name AND m.id = ids.id
