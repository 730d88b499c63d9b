SELECT region, ocean, location_id, species_count, measurement, water_sample_depth, latitude, longitude, full_date,
       greatest(count(DISTINCT sample_id) OVER (PARTITION BY location_id), 1) AS n_copies
FROM ${dim_location}
LEFT JOIN ${shown_samples} USING (latitude, longitude)
LEFT JOIN species_richness USING (latitude, longitude)
