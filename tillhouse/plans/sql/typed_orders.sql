-- Every raw order line after the cleaning rules, before any is rejected.
SELECT
    order_id,
    coalesce((SELECT cleaned FROM text_readings WHERE raw = r.customer_id), 'UNKNOWN') AS customer_id,
    product_id,
    coalesce((SELECT whole FROM text_readings WHERE raw = r.quantity), 1) AS quantity,
    (SELECT number FROM text_readings WHERE raw = r.unit_price) AS unit_price,
    (SELECT day_first FROM text_readings WHERE raw = r.order_date) AS order_date,
    (SELECT lower(cleaned) FROM text_readings WHERE raw = r.status) AS status,
    coalesce((SELECT number FROM text_readings WHERE raw = r.discount_pct), 0) AS discount_pct,
    _source_file,
    _ingested_at
FROM raw_orders r
