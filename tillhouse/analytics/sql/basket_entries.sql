SELECT DISTINCT order_id, product_id FROM kept_orders WHERE order_id <> '' AND product_id <> ''
