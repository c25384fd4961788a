SELECT
    customer_id,
    count(*) AS total_orders,
    sum(amount)::DOUBLE AS lifetime_value,
    round_even(lifetime_value / total_orders * 100, 0) / 100 AS avg_order_value,
    max(order_date) AS last_order_date
FROM kept_orders
GROUP BY customer_id
