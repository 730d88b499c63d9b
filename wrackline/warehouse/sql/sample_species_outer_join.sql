WITH species AS (
  SELECT if(isfinite(latitude), latitude, NULL) AS latitude, if(isfinite(longitude), longitude, NULL) AS longitude,
         species_count, true AS present
  FROM species_richness
)
SELECT coalesce(m.latitude, s.latitude) AS latitude, coalesce(m.longitude, s.longitude) AS longitude,
       sample_id, measurement, species_count,
       CASE WHEN present IS NULL THEN 'samples' WHEN sample_id IS NULL THEN 'species' ELSE 'both' END AS found_in
FROM ${clean_samples} m
FULL JOIN species s ON m.latitude IS NOT DISTINCT FROM s.latitude AND m.longitude IS NOT DISTINCT FROM s.longitude
