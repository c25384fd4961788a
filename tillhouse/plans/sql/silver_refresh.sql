SELECT 'silver' AS layer, 'silver.' || entity AS table_name, rows_in, rows_out, bad_rows FROM row_accounting
