SELECT max(number) FILTER (field_name = 'Latitude (degree)') AS latitude,
       max(number) FILTER (field_name = 'Longitude(degree)') AS longitude,
       max(text_value) FILTER (field_name = 'Ocean') AS ocean,
       max(text_value) FILTER (field_name = 'Region') AS region,
       max(text_value) FILTER (field_name = 'Marine Setting') AS marine_setting,
       max(text_value) FILTER (field_name = 'Sampling Method') AS sampling_method,
       max(text_value) FILTER (field_name = 'Unit') AS unit,
       max(text_value) FILTER (field_name = 'Concentration class range') AS concentration_class_range,
       max(text_value) FILTER (field_name = 'Concentration class text') AS concentration_class_text,
       max(text_value) FILTER (field_name = 'ORGANIZATION') AS organization,
       max(text_value) FILTER (field_name = 'Date (MM-DD-YYYY)') AS full_date,
       max(number) FILTER (field_name = 'Microplastics measurement') AS measurement,
       max(number) FILTER (field_name = 'Water Sample Depth (m)') AS water_sample_depth
FROM ${sample_csv_fields}
GROUP BY record_no
