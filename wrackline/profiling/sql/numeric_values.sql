-- Every value of every numeric raw column, nulls included.
SELECT 'plastic_samples' AS table_name, column_name, number
FROM plastic_samples UNPIVOT INCLUDE NULLS (number FOR column_name IN (
  sample_id, latitude, longitude, measurement, water_sample_depth, sediment_sample_depth, mesh_size, transect_no,
  volunteers_number, collecting_time, nurdle_amount, x, y
))
UNION ALL
SELECT 'species_richness', column_name, number
FROM species_richness UNPIVOT INCLUDE NULLS (number FOR column_name IN (latitude, longitude, species_count))
