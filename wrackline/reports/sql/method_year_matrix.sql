WITH uses AS MATERIALIZED ${methods_by_year},
favourites AS (
  SELECT sampling_method FROM uses WHERE sampling_method IS NOT NULL
  GROUP BY sampling_method ORDER BY sum(n_samples) DESC, sampling_method LIMIT 6
),
grouped AS (
  SELECT year, if(sampling_method IN (FROM favourites), sampling_method, 'Others') AS method_group, n_samples FROM uses
),
gaps AS (SELECT DISTINCT year, unnest((SELECT list(DISTINCT method_group) FROM grouped)), 0 FROM grouped)
SELECT year, method_group, sum(n_samples)::BIGINT AS n_samples FROM (FROM grouped UNION ALL FROM gaps) GROUP BY ALL
