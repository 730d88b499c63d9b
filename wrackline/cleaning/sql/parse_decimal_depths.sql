WITH texts AS (
  SELECT sample_id,
         replace(regexp_replace(ocean_bottom_depth, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), ',', '.')
           AS typed
  FROM plastic_samples
)
SELECT sample_id,
       CASE WHEN regexp_full_match(typed, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(TRY_CAST(typed AS DOUBLE))
            THEN TRY_CAST(typed AS DOUBLE) END AS bottom_depth,
       CASE WHEN bottom_depth IS NULL THEN 'Unknown' WHEN bottom_depth < 5 THEN '0–5m'
            WHEN bottom_depth < 20 THEN '5–20m'
            WHEN bottom_depth < 50 THEN '20–50m' WHEN bottom_depth < 200 THEN '50–200m'
            ELSE '200m+' END AS depth_band
FROM texts
