SELECT year(full_date)::INTEGER AS year,
       count(*) FILTER (is_before) AS n_before, sum(measurement) FILTER (is_before) AS total_before,
       count(*) FILTER (NOT is_before) AS n_after, sum(measurement) FILTER (NOT is_before) AS total_after
FROM (
  SELECT true AS is_before, full_date, measurement FROM ${clean_samples}
  UNION ALL SELECT false, full_date, measurement FROM ${upsert_samples}
)
WHERE full_date IS NOT NULL
GROUP BY ALL
