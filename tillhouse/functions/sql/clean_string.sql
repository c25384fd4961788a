SELECT order_id, r.customer_id AS raw_value, cleaned AS customer_id
FROM raw_orders r
LEFT JOIN text_readings ON raw = r.customer_id
