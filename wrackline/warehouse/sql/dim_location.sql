SELECT row_number() OVER (ORDER BY latitude, longitude) AS location_id, latitude, longitude
FROM (SELECT latitude, longitude FROM plastic_samples UNION SELECT latitude, longitude FROM species_richness)
WHERE isfinite(latitude) AND isfinite(longitude)
