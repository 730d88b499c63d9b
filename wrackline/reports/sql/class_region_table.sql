SELECT region, if(class_no > 0, class_text, NULL) AS class_text, class_no, avg_measurement, n_samples
FROM (
  SELECT *, list_position(['Very Low', 'Low', 'Medium', 'High', 'Very High'], class_text) AS class_no
  FROM ${class_by_region}
)
WHERE avg_measurement IS NOT NULL
