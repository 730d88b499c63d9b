SELECT row_number() OVER (ORDER BY avg(measurement) DESC NULLS LAST, region)::INTEGER AS rank_no,
       region, avg(measurement) AS avg_microplastics, count(*) AS n_samples
FROM ${samples_in_window}
WHERE region IS NOT NULL
GROUP BY region
QUALIFY rank_no <= 10
