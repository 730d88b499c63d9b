WITH measured AS MATERIALIZED (
  FROM ${shown_samples} WHERE region IS NOT NULL AND unit IS NOT NULL AND year IS NOT NULL AND measurement IS NOT NULL
),
years AS (
  SELECT region, unit, year, count(*) AS n_measured, round(avg(measurement), 12) AS avg_measurement
  FROM measured
  GROUP BY ALL
)
SELECT *,
       avg_measurement / (SELECT nullif(p.avg_measurement, 0) FROM years p
                          WHERE p.region = y.region AND p.unit = y.unit AND p.year = y.year - 1) AS ratio_to_previous,
       (SELECT round(avg(measurement), 12) FROM measured m
        WHERE m.region = y.region AND m.unit = y.unit AND m.year BETWEEN y.year - 2 AND y.year) AS avg_three_years
FROM years y
