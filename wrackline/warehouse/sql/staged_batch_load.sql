WITH facts AS (
  SELECT table_name, batch_id,
         bool_or(is_orphan) OR row_key IS NULL OR count(*) OVER (PARTITION BY table_name, row_key) > 1 AS is_faulty
  FROM ${staged_foreign_keys}
  GROUP BY table_name, row_no, row_key, batch_id
)
SELECT batch_id,
       count(*) FILTER (table_name = 'fact_microplastics') AS n_sample_rows,
       count(*) FILTER (table_name = 'fact_species') AS n_species_rows,
       count(*) FILTER (is_faulty) AS n_faulty_rows,
       if(bool_or(is_faulty), 'rejected', 'loaded') AS load_status,
       if(bool_or(is_faulty), 0, count(*)) AS n_loaded_rows
FROM facts
GROUP BY batch_id
