SELECT order_id, r.unit_price AS raw_value, number AS unit_price
FROM raw_orders r
LEFT JOIN text_readings ON raw = r.unit_price
