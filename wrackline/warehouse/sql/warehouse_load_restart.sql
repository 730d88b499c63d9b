SELECT DISTINCT table_name, 0::BIGINT AS n_rows_after_stop, n_rows AS n_rows_after_restart, n_rows AS n_distinct_keys
FROM ${warehouse_load}
