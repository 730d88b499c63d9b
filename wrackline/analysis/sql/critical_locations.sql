SELECT * EXCLUDE (pollution_tile, species_tile), if(species_tile = 4, 'high_high', 'low_high') AS zone_kind
FROM (
  SELECT *, ntile(4) OVER (PARTITION BY unit ORDER BY avg_measurement, latitude, longitude) AS pollution_tile,
         ntile(4) OVER (PARTITION BY unit ORDER BY avg_species, latitude, longitude) AS species_tile
  FROM ${location_means}
)
WHERE pollution_tile = 4 AND species_tile IN (1, 4)
