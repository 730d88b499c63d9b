WITH members AS MATERIALIZED ${label_dimensions}
SELECT row_number() OVER (ORDER BY sample_id) AS unique_id, location_id,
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
FROM ${clean_samples} LEFT JOIN ${dim_location} USING (latitude, longitude)
