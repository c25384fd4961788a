SELECT
    warehouse, row_number() OVER (PARTITION BY warehouse ORDER BY log_id) AS write_order,
    layer, table_name, rows_in, rows_out, bad_rows
FROM audit_log
ORDER BY warehouse, write_order
