WITH labelled (table_name) AS (VALUES
  ('dim_region'), ('dim_ocean'), ('dim_marine_setting'), ('dim_sampling_method'), ('dim_unit'),
  ('dim_concentration_class'), ('dim_organization')
),
checked AS (FROM labelled UNION ALL VALUES ('dim_date'), ('dim_location'), ('fact_microplastics'), ('fact_species')),
staged AS (
  SELECT dim_name AS table_name, member_id AS id, label_text, class_range, true AS present FROM staged_labels
  WHERE dim_name = 'dim_date' OR dim_name IN (FROM labelled)
  UNION ALL SELECT 'dim_location', location_id, NULL, NULL, true FROM staged_locations
  UNION ALL SELECT 'fact_microplastics', unique_id, NULL, NULL, true FROM staged_sample_facts
  UNION ALL SELECT 'fact_species', species_id, NULL, NULL, true FROM staged_species_facts
),
counts AS (
  SELECT table_name, count(present) - count(id) AS null_key, count(id) - count(DISTINCT id) AS duplicate_key,
         if(table_name IN ('dim_ocean', 'dim_region'), count(present) - count(label_text), NULL) AS null_label,
         if(table_name IN (FROM labelled),
            count(*) FILTER (length(label_text) > 255 OR length(class_range) > 64), NULL) AS too_long
  FROM checked LEFT JOIN staged USING (table_name)
  GROUP BY table_name
)
FROM counts UNPIVOT (n_violations FOR rule_name IN (null_key, duplicate_key, null_label, too_long))
