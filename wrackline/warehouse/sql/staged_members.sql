-- The ids that each foreign key column may hold.
SELECT 'location_id' AS column_name, location_id AS id FROM staged_locations
UNION
SELECT column_name, member_id
FROM staged_labels JOIN (VALUES
  ('dim_region', 'region_id'), ('dim_ocean', 'ocean_id'), ('dim_marine_setting', 'marine_setting_id'),
  ('dim_sampling_method', 'method_id'), ('dim_unit', 'unit_id'), ('dim_concentration_class', 'concentration_id'),
  ('dim_date', 'date_id'), ('dim_organization', 'organization_id')
) keys (dim_name, column_name) USING (dim_name)
