SELECT depth_band,
       row_number() OVER (PARTITION BY depth_band ORDER BY count(*) DESC, sampling_method NULLS FIRST)::INTEGER
         AS rank_no,
       sampling_method, count(*) AS n_samples
FROM (SELECT depth_band, lower(sampling_method) AS sampling_method FROM ${shown_samples})
GROUP BY depth_band, sampling_method
