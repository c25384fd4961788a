SELECT product_id, r.is_active AS raw_value, flag AS is_active
FROM raw_products r
LEFT JOIN text_readings ON raw = r.is_active
