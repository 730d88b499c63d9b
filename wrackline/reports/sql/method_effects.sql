SELECT row_number() OVER (ORDER BY avg(measurement) DESC NULLS LAST, sampling_method NULLS FIRST)::INTEGER AS rank_no,
       sampling_method, avg(measurement) AS avg_microplastics, stddev_samp(measurement) AS sd_micro,
       count(*) AS n_samples
FROM ${samples_in_window}
GROUP BY sampling_method
QUALIFY rank_no <= 10
