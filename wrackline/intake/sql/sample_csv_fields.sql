WITH records AS (
  SELECT *, 'Latitude (degree),Longitude(degree),Ocean,Region,Country,Marine Setting,Water Sample Depth (m),'
         || 'Sampling Method,Mesh size (mm),Volunteers Number,Standardized Nurdle  Amount,Microplastics measurement,'
         || 'Unit,Concentration class range,Concentration class text,ORGANIZATION,KEYWORDS,NCEI Accession No. Link,'
         || 'Date (MM-DD-YYYY),GlobalID' AS header
  FROM sample_csv
)
FROM ${fields_of_records}
