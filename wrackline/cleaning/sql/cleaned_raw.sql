-- The table "raw" with its 13 sample fields cleaned and any other columns unchanged.
WITH stripped AS (
  SELECT * EXCLUDE (ocean, region, marine_setting, sampling_method, organization),
         regexp_replace(COLUMNS('^(ocean|region|marine_setting|sampling_method|organization)$'),
                        '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
  FROM raw
),
titled AS (
  SELECT * REPLACE (
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(sampling_method, '\pL+|\PL')], '')
      AS sampling_method,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(concentration_class_text, '\pL+|\PL')], '')
      AS concentration_class_text
  )
  FROM stripped
),
respelled AS (
  SELECT * REPLACE (
    CASE WHEN ocean NOT IN ('', 'nan', 'NaN', 'None') THEN ocean END AS ocean,
    CASE WHEN region IN ('', 'nan', 'NaN', 'None') THEN NULL
         WHEN region IN ('Rio de la Plata', 'Rio de La Plata') THEN 'Río de la Plata'
         WHEN region = 'Eastern China Sea' THEN 'East China Sea'
         WHEN region = 'Barentsz Sea' THEN 'Barents Sea'
         WHEN region = 'The Coastal Waters of Southeast Alaska and British Columbia' THEN region[5:]
         ELSE region END AS region,
    CASE sampling_method
         WHEN 'Manta Net' THEN 'Manta net'
         WHEN 'Neuston Net' THEN 'Neuston net'
         WHEN 'Stainless-Steel Sampler' THEN 'Stainless steel sampler'
         WHEN 'Stainless Steel Spatula' THEN 'Stainless steel spatula'
         ELSE sampling_method END AS sampling_method,
    CASE WHEN unit = 'pieces kg-1 d.w.' THEN 'pieces/kg dry weight'
         WHEN unit IN ('pieces/10 mins', 'pieces/10min') THEN 'pieces/10 min'
         ELSE unit END AS unit,
    CASE WHEN concentration_class_range = '0' THEN '0-0.0005'
         WHEN concentration_class_range IN ('>10', '>200', '>40000') THEN '>=' || concentration_class_range[2:]
         ELSE concentration_class_range END AS concentration_class_range
  )
  FROM titled
)
SELECT s.* REPLACE (
  CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
  CASE WHEN isfinite(longitude) THEN longitude END AS longitude,
  CASE WHEN isfinite(measurement) THEN measurement END AS measurement,
  CASE WHEN isfinite(water_sample_depth) THEN water_sample_depth
       WHEN sampling_method = 'Hand Picking' THEN 2.5
       WHEN sampling_method = 'Manta net' THEN 0.2
       WHEN sampling_method = 'Pvc Cylinder' THEN 0.1 END AS water_sample_depth,
  d.sampled_on AS full_date
)
FROM respelled s LEFT JOIN ${dates_of_raw} d ON d.raw_date = s.full_date
