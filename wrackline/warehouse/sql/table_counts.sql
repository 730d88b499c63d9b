SELECT DISTINCT table_name, n_rows FROM ${warehouse_load}
