-- Every row of the star that the clean "samples" give, as a text without ids. Adding 0 turns -0 into 0.
WITH tidy AS MATERIALIZED (
  SELECT * REPLACE (latitude + 0 AS latitude, longitude + 0 AS longitude, measurement + 0 AS measurement,
                    water_sample_depth + 0 AS water_sample_depth),
         if(latitude + longitude IS NOT NULL, [latitude + 0, longitude + 0]::VARCHAR, NULL) AS location,
         if(concentration_class_range || concentration_class_text IS NOT NULL,
            [concentration_class_range, concentration_class_text]::VARCHAR, NULL) AS concentration_class,
         full_date::VARCHAR AS date
  FROM samples
),
estimates AS (
  SELECT if(isfinite(latitude), latitude, NULL) AS north, if(isfinite(longitude), longitude, NULL) AS east, species_count,
         if(north + east IS NOT NULL, [north + 0, east + 0]::VARCHAR, NULL) AS place
  FROM species_richness
)
(SELECT 'dim_' || field AS table_name, content
 FROM tidy UNPIVOT (content FOR field IN (location, region, ocean, marine_setting, sampling_method, unit,
                                          concentration_class, date, organization))
 UNION SELECT 'dim_location', place FROM estimates WHERE place IS NOT NULL)
UNION ALL
SELECT 'fact_microplastics', (location, region, ocean, marine_setting, sampling_method, unit, concentration_class, date,
                              organization, measurement, water_sample_depth)::VARCHAR
FROM tidy
UNION ALL
SELECT 'fact_species', (coalesce(location, place), species_count)::VARCHAR
FROM tidy FULL JOIN estimates ON latitude IS NOT DISTINCT FROM north AND longitude IS NOT DISTINCT FROM east
