SELECT
    supplier,
    date_trunc('month', order_date)::DATE AS order_month,
    count(*) AS order_rows,
    sum(amount)::DOUBLE AS revenue,
    sum(quantity * cost_price::DECIMAL(18, 6))::DOUBLE AS goods_cost,
    sum(amount - quantity * cost_price::DECIMAL(18, 6))::DOUBLE AS gross_profit
FROM (FROM kept_orders WHERE status = 'completed' AND order_date IS NOT NULL) o
ASOF JOIN product_versions v ON v.product_id = o.product_id AND o.order_date >= v._ingested_at
WHERE cost_price IS NOT NULL
GROUP BY ALL
