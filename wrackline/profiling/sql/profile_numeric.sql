SELECT table_name, column_name, count(v) AS n_values, avg(v) AS mean_value, stddev_samp(v) AS sd_value,
       min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max_value
FROM (SELECT *, if(isfinite(number), number, NULL) AS v FROM ${numeric_values})
WHERE column_name != 'sample_id'
GROUP BY ALL
