-- Every pair of a species fact row and a sample at one location, with its quartile in both orders.
WITH samples AS (
  SELECT location_id, sample_id, clean.region AS spelling, shown.region,
         avg(clean.measurement) OVER (PARTITION BY location_id) AS pollution
  FROM ${clean_samples} clean
  JOIN ${dim_location} USING (latitude, longitude)
  JOIN ${shown_samples} shown USING (sample_id)
),
species AS (SELECT row_number() OVER () AS species_id, * FROM ${species_fact_rows})
SELECT region,
       ntile(4) OVER (ORDER BY pollution NULLS FIRST, location_id, spelling NULLS FIRST, species_count NULLS FIRST,
                               species_id, sample_id) AS pollution_tile,
       ntile(4) OVER (ORDER BY species_count NULLS FIRST, location_id, spelling NULLS FIRST,
                               species_id, sample_id) AS species_tile
FROM samples JOIN species USING (location_id)
