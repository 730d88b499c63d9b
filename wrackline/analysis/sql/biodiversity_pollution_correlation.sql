WITH points AS (
  SELECT unit, avg_measurement AS x, avg_species AS y,
         rank() OVER (PARTITION BY unit ORDER BY x) + (count(*) OVER (PARTITION BY unit, x) - 1) / 2 AS x_rank,
         rank() OVER (PARTITION BY unit ORDER BY y) + (count(*) OVER (PARTITION BY unit, y) - 1) / 2 AS y_rank
  FROM ${location_means}
),
units AS (
  SELECT unit, count(*) AS n_locations, corr(x, y) AS of_values, corr(x_rank, y_rank) AS of_ranks,
         count(*) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 AS is_defined
  FROM points
  GROUP BY unit
)
SELECT unit, n_locations, if(is_defined, round(of_values, 9), NULL) AS pearson,
       if(is_defined, round(of_ranks, 9), NULL) AS spearman
FROM units
