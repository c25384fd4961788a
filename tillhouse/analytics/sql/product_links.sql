-- Every ordered pair of different products, with the number of baskets that hold both.
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
FROM basket_entries a
JOIN basket_entries b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY ALL
