WITH records AS (SELECT *, 'C-Square Code,Latitude,Longitude,Species Count' AS header FROM species_csv)
FROM ${fields_of_records}
