WITH stripped AS (
  SELECT sample_id, nullif(regexp_replace(country, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), '') AS spelling
  FROM plastic_samples
),
countries AS (
  SELECT sample_id, min(spelling) OVER (PARTITION BY lower(strip_accents(spelling))) AS country FROM stripped
)
SELECT (3 - grouping(ocean) - grouping(region) - grouping(country))::INTEGER AS level_no, unit, ocean, region, country,
       count(*) AS n_samples, sum(measurement) AS total_measurement, avg(measurement) AS avg_measurement
FROM ${shown_samples} JOIN countries USING (sample_id)
GROUP BY unit, ROLLUP (ocean, region, country)
