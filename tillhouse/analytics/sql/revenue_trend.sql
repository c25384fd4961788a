WITH daily AS (
    SELECT category, order_date::DATE AS order_date, sum(amount) AS total
    FROM described_lines
    WHERE order_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    d.category,
    d.order_date,
    d.total::DOUBLE AS revenue,
    (sum(e.total) FILTER (e.order_date >= d.order_date - 6))::DOUBLE AS revenue_7d,
    (sum(e.total) FILTER (year(e.order_date) = year(d.order_date)))::DOUBLE AS revenue_ytd,
    (d.total - coalesce(sum(e.total) FILTER (e.order_date = d.order_date - 7), 0))::DOUBLE AS week_change
FROM daily d
JOIN daily e ON e.category IS NOT DISTINCT FROM d.category AND e.order_date <= d.order_date
GROUP BY d.category, d.order_date, d.total
