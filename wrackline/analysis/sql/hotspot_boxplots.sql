WITH placed AS (
  SELECT *, quantile_cont(measurement, 0.25) OVER box AS p25, quantile_cont(measurement, 0.5) OVER box AS p50,
         quantile_cont(measurement, 0.75) OVER box AS p75
  FROM ${region_hotspots}
  WHERE measurement IS NOT NULL
  WINDOW box AS (PARTITION BY region)
),
judged AS (
  SELECT *, 1.5 * (p75 - p25) + 1e-9 AS reach, measurement < p25 - reach OR measurement > p75 + reach AS is_outlier
  FROM placed
)
SELECT region, count(*) AS n_values, min(measurement) FILTER (NOT is_outlier) AS whisker_low, p25, p50, p75,
       max(measurement) FILTER (NOT is_outlier) AS whisker_high, count(*) FILTER (is_outlier) AS n_outliers
FROM judged
GROUP BY ALL
