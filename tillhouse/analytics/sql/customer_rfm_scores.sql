SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT
        customer_id,
        (DATE '2024-12-31' - max(order_date)::DATE)::INTEGER AS recency_days,
        count(DISTINCT order_id) AS frequency,
        sum(amount)::DOUBLE AS monetary
    FROM kept_orders
    WHERE status = 'completed' AND order_date::DATE <= DATE '2024-12-31' AND customer_id <> 'UNKNOWN'
    GROUP BY customer_id
)
