SELECT customer_id, r.full_name AS raw_value, titled AS full_name
FROM raw_customers r
LEFT JOIN text_readings ON raw = r.full_name
