SELECT DISTINCT strftime(full_date, '%Y%m%d')::BIGINT AS date_id, full_date,
       year(full_date)::INTEGER AS year, month(full_date)::INTEGER AS month, day(full_date)::INTEGER AS day
FROM ${parse_sample_dates}
WHERE full_date IS NOT NULL
