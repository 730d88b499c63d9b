SELECT year,
       row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, sampling_method NULLS FIRST)::INTEGER AS rank_no,
       sampling_method, count(*) AS n_samples
FROM ${samples_in_window}
WHERE year IS NOT NULL
GROUP BY year, sampling_method
