SELECT
    category,
    order_rows,
    CASE WHEN discounts > 1 THEN if(abs(b) < 1e-12, 0, b) END AS slope,
    CASE WHEN discounts > 1 THEN if(abs(a) < 1e-12, 0, a) END AS intercept
FROM (
    SELECT
        category, count(*) AS order_rows, count(DISTINCT discount_pct) AS discounts,
        regr_slope(quantity, discount_pct) AS b, regr_intercept(quantity, discount_pct) AS a
    FROM described_lines
    WHERE status = 'completed' AND quantity > 0 AND discount_pct BETWEEN 0 AND 100
    GROUP BY category
)
