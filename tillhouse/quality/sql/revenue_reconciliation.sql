WITH entering AS (
    SELECT
        amount,
        (order_date IS NOT NULL)::BIGINT AS "gold.daily_revenue_summary",
        (SELECT count(*) FROM kept_products p WHERE p.product_id = o.product_id) AS "gold.product_performance",
        (SELECT count(*) FROM kept_customers c WHERE c.customer_id = o.customer_id) AS "gold.customer_lifetime_value",
        (SELECT count(city) FROM kept_customers c WHERE c.customer_id = o.customer_id) AS "gold.city_revenue_summary"
    FROM kept_orders o
)
SELECT
    table_name,
    coalesce(sum(amount), 0)::DOUBLE AS silver_total,
    amount_total AS gold_total,
    coalesce(sum(amount) FILTER (times = 0), 0)::DOUBLE AS left_out,
    count(*) FILTER (times = 0) AS rows_left_out,
    coalesce(sum((times - 1) * amount) FILTER (times > 1), 0)::DOUBLE AS counted_again
FROM gold_refresh
LEFT JOIN (FROM entering UNPIVOT (times FOR table_name IN (COLUMNS('^gold')))) USING (table_name)
WHERE table_name <> 'gold.return_analysis'
GROUP BY ALL
