SELECT customer_id, r.email AS raw_value, lower(cleaned) AS email
FROM raw_customers r
LEFT JOIN text_readings ON raw = r.email
