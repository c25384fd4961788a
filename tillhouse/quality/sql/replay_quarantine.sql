WITH lines AS (
    SELECT
        order_id,
        product_id,
        coalesce((SELECT whole FROM text_readings WHERE raw = r.quantity), 1) AS quantity,
        coalesce((SELECT number FROM text_readings WHERE raw = r.discount_pct), 0) AS discount_pct,
        (SELECT number FROM text_readings WHERE raw = r.unit_price) AS delivered_price,
        replace(regexp_replace(regexp_replace(unit_price, '^\$', ''), ',(\d\d?)$', '.\1'), ',', '') AS repaired
    FROM raw_orders r
), priced AS (
    SELECT *, CASE WHEN order_id IS NOT NULL AND product_id IS NOT NULL
        AND regexp_full_match(repaired, '[\t-\r ]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\t-\r ]*')
        AND isfinite(try_cast(repaired AS DOUBLE)) THEN try_cast(repaired AS DOUBLE) END AS unit_price
    FROM lines
)
SELECT
    order_id,
    product_id,
    CASE WHEN unit_price IS NULL THEN 'quarantined'
        WHEN delivered_price IS NULL THEN 'recovered' ELSE 'kept' END AS outcome,
    unit_price,
    round_even(unit_price * quantity * (1 - discount_pct / 100) * 100, 0) / 100 AS net_revenue,
    CASE WHEN unit_price IS NULL THEN concat_ws(',',
        if(order_id IS NULL, 'order_id', NULL),
        if(product_id IS NULL, 'product_id', NULL),
        if(delivered_price IS NULL, 'unit_price', NULL)) END AS failed_columns
FROM priced
