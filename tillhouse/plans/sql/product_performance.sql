SELECT
    product_id, product_name, category, margin_pct, stock_qty,
    count(DISTINCT order_id) AS times_ordered,
    coalesce(sum(quantity), 0)::BIGINT AS units_sold,
    coalesce(sum(amount), 0)::DOUBLE AS total_revenue
FROM kept_products
LEFT JOIN kept_orders USING (product_id)
GROUP BY ALL
