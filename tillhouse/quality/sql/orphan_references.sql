SELECT link_name, missing_id, count(*) AS row_count, sum(money)::DOUBLE AS amount
FROM (
    SELECT 'orders.customer_id', customer_id, amount FROM kept_orders ANTI JOIN kept_customers USING (customer_id)
    UNION ALL
    SELECT 'orders.product_id', product_id, amount FROM kept_orders ANTI JOIN kept_products USING (product_id)
    UNION ALL
    SELECT 'returns.product_id', product_id, refund FROM kept_returns ANTI JOIN kept_products USING (product_id)
    UNION ALL
    SELECT 'returns.order_id', order_id, refund FROM kept_returns ANTI JOIN kept_orders USING (order_id)
) AS dangling(link_name, missing_id, money)
WHERE missing_id IS NOT NULL
GROUP BY ALL
