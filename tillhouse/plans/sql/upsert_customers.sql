SELECT
    customer_id,
    last(full_name ORDER BY _ingested_at, full_name) FILTER (full_name IS NOT NULL) AS full_name,
    last(email ORDER BY _ingested_at, email) FILTER (email IS NOT NULL) AS email,
    last(city ORDER BY _ingested_at, city) FILTER (city IS NOT NULL) AS city,
    last(signup_date ORDER BY _ingested_at, signup_date) FILTER (signup_date IS NOT NULL) AS signup_date,
    last(tier ORDER BY _ingested_at, tier) FILTER (tier IS NOT NULL) AS tier,
    min(_ingested_at) AS first_seen,
    max(_ingested_at) AS last_seen
FROM kept_customers
GROUP BY customer_id
