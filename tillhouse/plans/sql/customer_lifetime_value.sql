SELECT
    customer_id, full_name, city, tier,
    coalesce(lines, 0) AS total_orders,
    coalesce(spend, 0) AS lifetime_value,
    coalesce(round_even(spend / lines * 100, 0) / 100, 0) AS avg_order_value,
    last_order_date,
    coalesce(returned, 0)::BIGINT AS total_returns
FROM kept_customers
LEFT JOIN (
    SELECT
        customer_id,
        count(*) AS lines,
        sum(amount)::DOUBLE AS spend,
        max(order_date) AS last_order_date,
        sum((SELECT count(*) FROM kept_returns r WHERE r.order_id = o.order_id)) AS returned
    FROM kept_orders o
    GROUP BY customer_id
) USING (customer_id)
