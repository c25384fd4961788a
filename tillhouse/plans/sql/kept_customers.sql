-- Cleaned customers with their load time.
SELECT
    customer_id,
    (SELECT titled FROM text_readings WHERE raw = r.full_name) AS full_name,
    (SELECT lower(cleaned) FROM text_readings WHERE raw = r.email) AS email,
    (SELECT titled FROM text_readings WHERE raw = r.city) AS city,
    (SELECT month_first FROM text_readings WHERE raw = r.signup_date) AS signup_date,
    (SELECT titled FROM text_readings WHERE raw = r.tier) AS tier,
    _ingested_at
FROM raw_customers r
WHERE customer_id IS NOT NULL
