SELECT unit, latitude, longitude, count(*) AS n_measured, min(full_date) AS first_date, max(full_date) AS last_date,
       round(regr_slope(measurement, (full_date - DATE '1970-01-01') / 365.25), 9) + 0 AS slope_per_year
FROM ${shown_samples}
WHERE COLUMNS(['unit', 'latitude', 'longitude', 'full_date', 'measurement']) IS NOT NULL
GROUP BY unit, latitude, longitude
HAVING count(DISTINCT year) >= 3
