SELECT
    grouping(order_month, category, tier)::INTEGER AS total_level, order_month, category, tier,
    count(DISTINCT order_id) AS total_orders, sum(quantity)::BIGINT AS units_sold, sum(amount)::DOUBLE AS revenue
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM described_lines)
GROUP BY CUBE (order_month, category, tier)
HAVING count(*) > 0
