WITH samples AS ${geo_normalize},
points AS (
  SELECT latitude AS point_latitude, longitude AS point_longitude, avg(species_count) AS avg_species
  FROM ${mapped_species}
  GROUP BY ALL
),
distances AS (
  SELECT sample_id, points.*, round(2 * 6371000 * asin(least(1, sqrt(
           sin(radians(point_latitude - latitude) / 2) ** 2
           + cos(radians(latitude)) * cos(radians(point_latitude)) * sin(radians(point_longitude - longitude) / 2) ** 2
         ))))::INTEGER AS distance_m
  FROM samples JOIN points ON point_latitude BETWEEN latitude - 0.3 AND latitude + 0.3
),
nearest AS (
  FROM distances WHERE distance_m <= 25000
  QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY distance_m, point_latitude, point_longitude) = 1
)
SELECT sample_id, point_latitude, point_longitude, avg_species, distance_m
FROM samples LEFT JOIN nearest USING (sample_id)
