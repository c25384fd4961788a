SELECT
    product_id,
    own::DOUBLE AS revenue,
    revenue_rank,
    running / total AS cumulative_share,
    CASE WHEN running - own < 0.8 * total THEN 'A' WHEN running - own < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER w AS revenue_rank, sum(own) OVER w AS running, sum(own) OVER () AS total
    FROM (SELECT product_id, sum(amount) AS own FROM kept_orders GROUP BY product_id HAVING own > 0)
    WINDOW w AS (ORDER BY own DESC, product_id)
)
