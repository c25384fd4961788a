SELECT
    order_date::DATE AS order_date,
    count(DISTINCT order_id) AS total_orders,
    sum(amount)::DOUBLE AS gross_revenue,
    coalesce(sum(amount) FILTER (status = 'completed'), 0)::DOUBLE AS completed_revenue,
    count(*) FILTER (status = 'cancelled') AS cancelled_orders,
    max(_ingested_at) AS last_loaded_at
FROM kept_orders
WHERE order_date IS NOT NULL
GROUP BY 1
