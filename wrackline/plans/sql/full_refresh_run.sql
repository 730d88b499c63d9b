WITH plastic_samples AS MATERIALIZED (SELECT row_number() OVER () AS sample_id, * FROM ${extract_sample_csv}),
species_richness AS MATERIALIZED ${extract_species_csv}
SELECT DISTINCT 'table' AS output_kind, table_name AS output_name, n_rows FROM ${warehouse_load}
UNION ALL SELECT 'report', report_name, n_rows FROM ${report_sizes}
