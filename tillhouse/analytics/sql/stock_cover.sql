SELECT
    product_id,
    stock_qty,
    coalesce(units, 0) AS units_90d,
    CASE WHEN units > 0 THEN greatest(stock_qty, 0) * 90 / units END AS days_of_cover
FROM upsert_products
LEFT JOIN (
    SELECT product_id, sum(quantity)::BIGINT AS units
    FROM kept_orders
    WHERE status = 'completed' AND DATE '2024-12-31' - order_date::DATE BETWEEN 0 AND 89
    GROUP BY product_id
) USING (product_id)
WHERE is_active
