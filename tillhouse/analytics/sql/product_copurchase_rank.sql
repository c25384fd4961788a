WITH RECURSIVE nodes AS (
    SELECT product_a AS product_id, count(*) AS neighbours, sum(baskets) AS weight, count(*) OVER () AS n
    FROM product_links
    GROUP BY product_a
), ranks AS (
    SELECT 0 AS step, product_id, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, product_b, 0.15::DOUBLE / n + 0.85::DOUBLE * sum(score * baskets / weight)
    FROM ranks
    JOIN nodes USING (product_id)
    JOIN product_links ON product_a = product_id
    WHERE step < 20
    GROUP BY step, product_b, n
)
SELECT product_id, neighbours, score FROM ranks JOIN nodes USING (product_id) WHERE step = 20
