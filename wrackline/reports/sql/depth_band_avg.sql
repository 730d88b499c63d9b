SELECT row_number() OVER (ORDER BY avg(measurement) DESC NULLS LAST, depth_band)::INTEGER AS rank_no,
       depth_band, avg(measurement) AS avg_microplastics, count(*) AS n_samples
FROM (SELECT * REPLACE (replace(depth_band, '–', '-') AS depth_band) FROM ${samples_in_window})
WHERE water_sample_depth IS NOT NULL
GROUP BY depth_band
