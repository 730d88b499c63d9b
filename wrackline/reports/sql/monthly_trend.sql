WITH sampled AS (
  SELECT month(full_date) AS month, avg(measurement) AS avg_microplastics, count(*) AS n_samples
  FROM ${samples_in_window}
  WHERE full_date IS NOT NULL
  GROUP BY ALL
)
SELECT month::INTEGER AS month, strftime(make_date(2000, month, 1), '%b') AS month_name, avg_microplastics, n_samples
FROM range(1, 13) calendar (month) LEFT JOIN sampled USING (month)
WHERE EXISTS (FROM sampled)
