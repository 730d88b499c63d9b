SELECT row_number() OVER (ORDER BY sum(measurement) DESC NULLS LAST, region, ocean NULLS FIRST)::INTEGER AS rank_no,
       region, ocean, sum(measurement) AS sum_measurements, count(*) AS n_samples
FROM ${samples_in_window}
WHERE region IS NOT NULL
GROUP BY region, ocean
