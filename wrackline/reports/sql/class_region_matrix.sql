SELECT region,
       coalesce(max(avg_measurement) FILTER (class_no = 1), 0) AS very_low,
       coalesce(max(avg_measurement) FILTER (class_no = 2), 0) AS low,
       coalesce(max(avg_measurement) FILTER (class_no = 3), 0) AS medium,
       coalesce(max(avg_measurement) FILTER (class_no = 4), 0) AS high,
       coalesce(max(avg_measurement) FILTER (class_no = 5), 0) AS very_high
FROM ${class_region_table}
GROUP BY region
