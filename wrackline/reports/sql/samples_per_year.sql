SELECT year, count(*) AS n_samples FROM ${samples_in_window} WHERE year IS NOT NULL GROUP BY year
