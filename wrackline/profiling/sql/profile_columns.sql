SELECT table_name, column_name,
       if(column_name IN ('sample_id', 'transect_no', 'volunteers_number', 'species_count'), 'integer', 'float')
         AS value_kind,
       count(*) AS n_rows, count(*) FILTER (NOT isnan(number)) AS n_filled
FROM ${numeric_values}
GROUP BY ALL
UNION ALL SELECT 'plastic_samples', column_name, 'text', (SELECT count(*) FROM plastic_samples), n_values
FROM ${profile_text}
UNION ALL SELECT 'species_richness', 'c_square_code', 'text', count(*), count(c_square_code) FROM species_richness
