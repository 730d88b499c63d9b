SELECT row_number() OVER (ORDER BY sample_id)::INTEGER AS row_no,
       CASE WHEN typeof(COLUMNS(*)) != 'DOUBLE' OR NOT isnan(TRY_CAST(COLUMNS(*) AS DOUBLE)) THEN COLUMNS(*) END
FROM (FROM plastic_samples ORDER BY sample_id LIMIT 20)
