SELECT order_id, r.order_date AS raw_value, day_first AS order_date
FROM raw_orders r
LEFT JOIN text_readings ON raw = r.order_date
