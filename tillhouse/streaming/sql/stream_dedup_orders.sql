SELECT DISTINCT order_id, customer_id, product_id, quantity, unit_price, order_date, status, discount_pct
FROM raw_orders
