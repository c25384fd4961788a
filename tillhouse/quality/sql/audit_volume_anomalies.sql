SELECT
    log_id, warehouse, table_name, rows_out, list_sort(recent)[4] AS baseline,
    CASE WHEN rows_out < baseline / 2 THEN 'drop' WHEN rows_out > baseline * 2 THEN 'jump' END AS anomaly
FROM (
    SELECT *, list(rows_out) OVER (
        PARTITION BY warehouse, table_name ORDER BY log_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    ) AS recent
    FROM audit_log
    WHERE table_name IS NOT NULL AND rows_out IS NOT NULL
)
WHERE len(recent) = 7 AND anomaly IS NOT NULL
