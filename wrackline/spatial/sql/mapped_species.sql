-- Species counts that lie on the map.
FROM (
  SELECT latitude, if(s.longitude > 180, s.longitude - 360, s.longitude) AS longitude, species_count
  FROM species_richness s
  WHERE isfinite(s.latitude) AND isfinite(s.longitude)
)
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND species_count IS NOT NULL
