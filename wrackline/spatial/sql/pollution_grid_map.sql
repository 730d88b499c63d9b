WITH richness AS (
  SELECT least(floor(2 * latitude), 179)::INTEGER AS cell_row,
         if(longitude = 180, -360, floor(2 * longitude))::INTEGER AS cell_col, avg(species_count) AS avg_species
  FROM ${mapped_species}
  GROUP BY ALL
)
SELECT cell_row, cell_col, unit, count(*) AS n_samples, avg(measurement) AS avg_measurement,
       max(measurement) AS max_measurement, avg_species
FROM ${mapped_samples} LEFT JOIN richness USING (cell_row, cell_col)
GROUP BY ALL
