SELECT
    window_start,
    count(*) AS rows_in,
    count(*) FILTER (rejected) AS bad_rows,
    count(*) FILTER (NOT rejected AND order_date IS NULL) AS undated_rows,
    count(*) FILTER (NOT rejected AND customer_id = 'UNKNOWN') AS unknown_customer_rows,
    bad_rows / rows_in AS reject_rate
FROM (
    SELECT
        *,
        order_id IS NULL OR product_id IS NULL OR unit_price IS NULL AS rejected,
        _ingested_at::DATE - unnest(range(7))::INTEGER AS window_start
    FROM typed_orders
)
GROUP BY window_start
