WITH needs AS (
    SELECT 'gold.' || name AS table_name, 'silver.' || unnest(inputs) AS input_table
    FROM (VALUES
        ('daily_revenue_summary', ['orders']),
        ('product_performance', ['orders', 'products']),
        ('customer_lifetime_value', ['orders', 'customers', 'returns']),
        ('city_revenue_summary', ['orders', 'customers']),
        ('return_analysis', ['returns'])
    ) AS kpis(name, inputs)
)
SELECT g.log_id, g.warehouse, g.table_name, g.input_table, s.run_timestamp AS input_written_at
FROM (FROM audit_log JOIN needs USING (table_name)) g
ASOF LEFT JOIN audit_log s ON s.warehouse = g.warehouse AND s.table_name = g.input_table AND g.log_id > s.log_id
WHERE s.run_timestamp IS NULL OR s.run_timestamp::DATE < g.run_timestamp::DATE
