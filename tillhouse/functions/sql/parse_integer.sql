SELECT order_id, r.quantity AS raw_value, whole AS quantity
FROM raw_orders r
LEFT JOIN text_readings ON raw = r.quantity
