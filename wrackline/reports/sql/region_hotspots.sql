SELECT region, measurement
FROM ${shown_samples}
WHERE region IN (
  SELECT region FROM ${samples_in_window} WHERE region IS NOT NULL
  GROUP BY region ORDER BY sum(measurement) DESC NULLS LAST, region LIMIT 10
)
