WITH raw AS (FROM plastic_samples WHERE full_date IS NOT NULL)
SELECT s.full_date AS raw_date, d.sampled_on AS full_date, d.form_no, count(*) AS n_rows
FROM raw s LEFT JOIN ${dates_of_raw} d ON d.raw_date = s.full_date
GROUP BY s.full_date, d.sampled_on, d.form_no
