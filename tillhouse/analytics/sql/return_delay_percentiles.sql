SELECT
    category,
    count(*) AS return_count,
    avg(delay) AS mean_days,
    list_sort(list(delay))[(count(*) + 1) // 2]::INTEGER AS median_days,
    list_sort(list(delay))[(9 * count(*) + 9) // 10]::INTEGER AS p90_days
FROM (
    SELECT product_id, return_date::DATE - (
        SELECT min(order_date)::DATE FROM kept_orders o WHERE o.order_id = r.order_id AND o.product_id = r.product_id
    ) AS delay
    FROM kept_returns r
    WHERE order_id <> ''
)
LEFT JOIN upsert_products USING (product_id)
WHERE delay >= 0
GROUP BY category
