SELECT column_name, spelling,
       min(spelling) OVER (PARTITION BY column_name, lower(strip_accents(spelling))) AS shown_label,
       count(*) AS n_samples
FROM ${clean_label_values}
GROUP BY column_name, spelling
