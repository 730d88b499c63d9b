SELECT max(number) FILTER (field_name = 'Latitude') AS latitude,
       max(number) FILTER (field_name = 'Longitude') AS longitude,
       max(TRY_CAST(number AS INTEGER)) FILTER (field_name = 'Species Count' AND number = floor(number))
         AS species_count
FROM ${species_csv_fields}
GROUP BY record_no
