-- One row for every source value of the raw tables.
SELECT 'orders' AS entity, column_name, value
FROM raw_orders UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^[^_]')))
UNION ALL
SELECT 'products' AS entity, column_name, value
FROM raw_products UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^[^_]')))
UNION ALL
SELECT 'customers' AS entity, column_name, value
FROM raw_customers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^[^_]')))
UNION ALL
SELECT 'returns' AS entity, column_name, value
FROM raw_returns UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^[^_]')))
