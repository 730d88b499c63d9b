SELECT row_number() OVER (ORDER BY sum(measurement) DESC NULLS LAST, ocean NULLS FIRST)::INTEGER AS rank_no,
       ocean, sum(measurement) AS total_microplastics, avg(measurement) AS avg_microplastics, count(*) AS n_samples
FROM ${samples_in_window}
GROUP BY ocean
