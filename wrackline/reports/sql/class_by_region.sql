SELECT region, concentration_class_text AS class_text, avg(measurement) AS avg_measurement, count(*) AS n_samples
FROM ${shown_samples}
WHERE concentration_class_text IS NOT NULL AND concentration_class_range IS NOT NULL
  AND region IN (
    SELECT region FROM ${samples_in_window} WHERE region IS NOT NULL
    GROUP BY region ORDER BY count(*) DESC, region LIMIT 20
  )
GROUP BY ALL
