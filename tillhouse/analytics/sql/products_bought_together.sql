WITH popularity AS (SELECT product_id, count(*) AS n FROM basket_entries GROUP BY product_id)
SELECT
    product_a, product_b, baskets, a.n AS baskets_a, b.n AS baskets_b,
    baskets * (SELECT count(DISTINCT order_id) FROM basket_entries) / (a.n * b.n) AS lift
FROM product_links
JOIN popularity a ON a.product_id = product_a
JOIN popularity b ON b.product_id = product_b
WHERE product_a < product_b AND baskets >= 3
