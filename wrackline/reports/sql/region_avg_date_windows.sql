WITH windows (window_name, first_day, day_after) AS (VALUES
  ('all', NULL, NULL), ('from', DATE '2015-01-01', NULL), ('until', NULL, DATE '2015-01-01'),
  ('between', DATE '2019-03-15', DATE '2021-09-01')
)
SELECT window_name,
       row_number() OVER (PARTITION BY window_name ORDER BY avg(measurement) DESC NULLS LAST, region)::INTEGER
         AS rank_no,
       region, avg(measurement) AS avg_microplastics, count(*) AS n_samples
FROM ${shown_samples}
JOIN windows ON (first_day IS NULL OR full_date >= first_day) AND (day_after IS NULL OR full_date < day_after)
WHERE region IS NOT NULL
GROUP BY window_name, region
QUALIFY rank_no <= 10
