WITH RECURSIVE found AS (
    SELECT order_id, [product_id] AS product_ids FROM basket_entries
    UNION ALL
    SELECT order_id, list_append(product_ids, product_id) AS grown
    FROM found
    JOIN basket_entries USING (order_id)
    WHERE len(product_ids) < 4 AND product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY grown)
        >= (SELECT greatest(5, count(DISTINCT order_id) / 2000) FROM basket_entries)
)
SELECT product_ids, len(product_ids)::INTEGER AS set_size, count(*) AS baskets
FROM found
WHERE len(product_ids) > 1
GROUP BY product_ids
