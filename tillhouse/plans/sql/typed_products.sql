-- Every raw product after the cleaning rules, before any is rejected.
SELECT
    product_id,
    (SELECT cleaned FROM text_readings WHERE raw = r.product_name) AS product_name,
    (SELECT cleaned FROM text_readings WHERE raw = r.category) AS category,
    (SELECT number FROM text_readings WHERE raw = r.cost_price) AS cost_price,
    (SELECT number FROM text_readings WHERE raw = r.sell_price) AS sell_price,
    coalesce((SELECT whole FROM text_readings WHERE raw = r.stock_qty), 0) AS stock_qty,
    supplier,
    (SELECT flag FROM text_readings WHERE raw = r.is_active) AS is_active,
    _source_file,
    _ingested_at
FROM raw_products r
