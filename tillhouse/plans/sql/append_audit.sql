SELECT * FROM audit_log
UNION ALL
SELECT
    (SELECT coalesce(max(log_id), 0) FROM audit_log)
        + list_position(['orders', 'products', 'customers', 'returns'], entity),
    'main', TIMESTAMP '2025-02-01 08:00:00', 'silver', 'silver.' || entity, rows_in, rows_out, bad_rows, ''
FROM row_accounting
