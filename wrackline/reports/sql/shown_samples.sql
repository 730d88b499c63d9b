-- Clean samples under the labels that reports show.
SELECT * REPLACE (
  min(ocean) OVER (PARTITION BY lower(strip_accents(ocean))) AS ocean,
  min(region) OVER (PARTITION BY lower(strip_accents(region))) AS region,
  min(marine_setting) OVER (PARTITION BY lower(strip_accents(marine_setting))) AS marine_setting,
  min(sampling_method) OVER (PARTITION BY lower(strip_accents(sampling_method))) AS sampling_method,
  min(unit) OVER (PARTITION BY lower(strip_accents(unit))) AS unit,
  min(concentration_class_text) OVER (PARTITION BY lower(strip_accents(concentration_class_text)))
    AS concentration_class_text,
  min(organization) OVER (PARTITION BY lower(strip_accents(organization))) AS organization
), year(full_date)::INTEGER AS year,
  CASE WHEN water_sample_depth IS NULL THEN 'Unknown' WHEN water_sample_depth < 5 THEN '0–5m'
       WHEN water_sample_depth < 20 THEN '5–20m' WHEN water_sample_depth < 50 THEN '20–50m'
       WHEN water_sample_depth < 200 THEN '50–200m' ELSE '200m+' END AS depth_band
FROM ${clean_samples}
