SELECT
    city,
    count(DISTINCT customer_id) AS total_customers,
    count(DISTINCT order_id) AS total_orders,
    coalesce(sum(amount), 0)::DOUBLE AS total_revenue,
    round_even(sum(amount)::DOUBLE / count(amount) * 100, 0) / 100 AS avg_order_value
FROM kept_customers
LEFT JOIN kept_orders USING (customer_id)
WHERE city IS NOT NULL
GROUP BY city
