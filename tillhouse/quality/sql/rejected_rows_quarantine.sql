SELECT *
FROM (
    SELECT 'orders', order_id, concat_ws(',',
        if(order_id IS NULL, 'order_id', NULL),
        if(product_id IS NULL, 'product_id', NULL),
        if(unit_price IS NULL, 'unit_price', NULL)), _source_file, _ingested_at
    FROM typed_orders
    UNION ALL
    SELECT 'products', product_id, concat_ws(',',
        if(product_id IS NULL, 'product_id', NULL),
        if(product_name IS NULL, 'product_name', NULL)), _source_file, _ingested_at
    FROM typed_products
    UNION ALL
    SELECT 'customers', customer_id, if(customer_id IS NULL, 'customer_id', ''), _source_file, _ingested_at
    FROM raw_customers
    UNION ALL
    SELECT 'returns', return_id, concat_ws(',',
        if(return_id IS NULL, 'return_id', NULL),
        if(return_date IS NULL, 'return_date', NULL),
        if(order_id IS NULL, 'order_id', NULL)), _source_file, _ingested_at
    FROM typed_returns
) AS checked(entity, record_key, failed_columns, _source_file, _ingested_at)
WHERE failed_columns <> ''
