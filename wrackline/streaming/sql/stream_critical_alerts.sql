WITH units AS (
  SELECT unit, list_sort(list(measurement))[ceil(0.75 * count(*))::BIGINT] AS cut_off
  FROM ${clean_samples}
  WHERE measurement IS NOT NULL
  GROUP BY unit
),
positions AS MATERIALIZED (
  SELECT latitude, longitude, avg(species_count) AS avg_species
  FROM species_richness
  WHERE isfinite(latitude) AND isfinite(longitude) AND species_count IS NOT NULL
  GROUP BY ALL
),
zones AS (
  SELECT *, CASE
    WHEN avg_species >= (SELECT list_sort(list(avg_species))[ceil(0.75 * count(*))::BIGINT] FROM positions)
      THEN 'high_high'
    WHEN avg_species <= (SELECT list_sort(list(avg_species))[ceil(0.25 * count(*))::BIGINT] FROM positions)
      THEN 'low_high'
  END AS zone_kind
  FROM positions
)
SELECT message_id, sample_id, unit, measurement, avg_species, zone_kind
FROM ${clean_messages} JOIN units USING (unit) JOIN zones USING (latitude, longitude)
WHERE change_kind != 'withdraw' AND measurement >= cut_off AND zone_kind IS NOT NULL
