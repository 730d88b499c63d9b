WITH pollution AS (
  SELECT unit, latitude, longitude, round(avg(measurement), 9) AS avg_measurement
  FROM ${shown_samples}
  WHERE unit IS NOT NULL AND measurement IS NOT NULL
  GROUP BY ALL
),
richness AS (
  SELECT latitude, longitude, round(avg(species_count), 9) AS avg_species
  FROM species_richness
  WHERE species_count IS NOT NULL
  GROUP BY ALL
)
FROM pollution JOIN richness USING (latitude, longitude)
