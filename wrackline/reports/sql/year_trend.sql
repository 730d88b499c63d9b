SELECT year, avg(measurement) AS avg_microplastics, sum(measurement) AS total_microplastics, count(*) AS n_samples,
       count(measurement) > 0 AND row_number() OVER (ORDER BY sum(measurement) DESC NULLS LAST, year) = 1 AS is_peak
FROM ${samples_in_window}
WHERE year IS NOT NULL
GROUP BY year
