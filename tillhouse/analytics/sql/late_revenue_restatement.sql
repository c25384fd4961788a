SELECT
    order_date::DATE AS order_date,
    coalesce(sum(amount) FILTER (delay <= 1), 0)::DOUBLE AS on_time_revenue,
    coalesce(sum(amount) FILTER (delay > 1), 0)::DOUBLE AS late_revenue,
    count(*) FILTER (delay > 1) AS late_rows,
    max(delay)::INTEGER AS max_delay_days
FROM (SELECT *, _ingested_at::DATE - order_date::DATE AS delay FROM kept_orders WHERE order_date IS NOT NULL)
GROUP BY 1
