WITH final AS MATERIALIZED ${upsert_samples},
old_members AS MATERIALIZED ${label_dimensions},
old_locations AS MATERIALIZED ${dim_location},
new_members AS (
  (SELECT 'dim_' || field AS dim_name, label_text, NULL AS class_range
   FROM final UNPIVOT (label_text FOR field IN (region, ocean, marine_setting, sampling_method, unit, organization))
   UNION
   SELECT 'dim_concentration_class', concentration_class_text, concentration_class_range
   FROM final
   WHERE concentration_class_text IS NOT NULL AND concentration_class_range IS NOT NULL)
  EXCEPT SELECT dim_name, label_text, class_range FROM old_members
),
members AS MATERIALIZED (
  SELECT * REPLACE (row_number() OVER (PARTITION BY dim_name ORDER BY member_id NULLS LAST, class_range, label_text) AS member_id)
  FROM (FROM old_members UNION ALL BY NAME FROM new_members)
),
new_locations AS (
  SELECT latitude, longitude FROM final WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  EXCEPT SELECT latitude, longitude FROM old_locations
),
locations AS (
  SELECT * REPLACE (row_number() OVER (ORDER BY location_id NULLS LAST, latitude, longitude) AS location_id)
  FROM (FROM old_locations UNION ALL BY NAME FROM new_locations)
),
ids AS (
  SELECT sample_id, row_number() OVER (ORDER BY plastic_samples.sample_id NULLS LAST, final.sample_id) AS unique_id
  FROM plastic_samples FULL JOIN final USING (sample_id)
)
SELECT sample_id, unique_id, location_id,
       (SELECT member_id FROM members WHERE dim_name = 'dim_region' AND label_text = region) AS region_id,
       (SELECT member_id FROM members WHERE dim_name = 'dim_ocean' AND label_text = ocean) AS ocean_id,
       (SELECT member_id FROM members WHERE dim_name = 'dim_marine_setting' AND label_text = marine_setting)
         AS marine_setting_id,
       (SELECT member_id FROM members WHERE dim_name = 'dim_sampling_method' AND label_text = sampling_method)
         AS method_id,
       (SELECT member_id FROM members WHERE dim_name = 'dim_unit' AND label_text = unit) AS unit_id,
       (SELECT member_id FROM members
        WHERE class_range = concentration_class_range AND label_text = concentration_class_text)
         AS concentration_id,
       strftime(full_date, '%Y%m%d')::BIGINT AS date_id,
       (SELECT member_id FROM members WHERE dim_name = 'dim_organization' AND label_text = organization)
         AS organization_id,
       measurement, water_sample_depth
FROM final JOIN ids USING (sample_id) LEFT JOIN locations USING (latitude, longitude)
