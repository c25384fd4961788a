SELECT *
FROM (
    SELECT 'orders', order_id, product_id, count(*), count(DISTINCT t) FROM silver_orders t GROUP BY 2, 3
    UNION ALL SELECT 'products', product_id, NULL, count(*), count(DISTINCT t) FROM silver_products t GROUP BY 2
    UNION ALL SELECT 'customers', customer_id, NULL, count(*), count(DISTINCT t) FROM silver_customers t GROUP BY 2
    UNION ALL SELECT 'returns', return_id, NULL, count(*), count(DISTINCT t) FROM silver_returns t GROUP BY 2
) AS counted(entity, record_key, line_product_id, row_count, versions)
WHERE row_count > 1
