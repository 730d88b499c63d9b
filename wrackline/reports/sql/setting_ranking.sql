SELECT row_number() OVER (ORDER BY avg(measurement) DESC NULLS LAST, marine_setting)::INTEGER AS rank_no,
       marine_setting, avg(measurement) AS avg_microplastics, sum(measurement) AS total_microplastics,
       count(*) AS n_samples
FROM ${samples_in_window}
WHERE marine_setting IS NOT NULL
GROUP BY marine_setting
QUALIFY rank_no <= 10
