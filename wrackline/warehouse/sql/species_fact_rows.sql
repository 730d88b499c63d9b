-- The species fact without species_id, whose assignment to the rows is arbitrary.
SELECT location_id, species_count
FROM ${sample_species_outer_join} LEFT JOIN ${dim_location} USING (latitude, longitude)
