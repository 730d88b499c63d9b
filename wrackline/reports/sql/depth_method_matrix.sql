WITH uses AS MATERIALIZED ${methods_by_depth},
favourites AS (
  SELECT sampling_method FROM uses WHERE sampling_method IS NOT NULL
  GROUP BY sampling_method ORDER BY sum(n_samples) DESC, sampling_method LIMIT 8
),
cells AS (
  SELECT unnest([1, 2, 3, 4, 5, 6]) AS band_no,
         unnest(['0–5m', '5–20m', '20–50m', '50–200m', '200m+', 'Unknown']) AS depth_band, sampling_method
  FROM favourites
)
SELECT cells.*, coalesce(n_samples, 0) AS n_samples FROM cells LEFT JOIN uses USING (depth_band, sampling_method)
