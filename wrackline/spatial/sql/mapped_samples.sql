-- Samples that lie on the map, with their grid cell.
SELECT s.* EXCLUDE (latitude, longitude), least(floor(2 * g.latitude), 179)::INTEGER AS cell_row,
       if(g.longitude = 180, -360, floor(2 * g.longitude))::INTEGER AS cell_col
FROM ${shown_samples} s JOIN ${geo_normalize} g USING (sample_id)
