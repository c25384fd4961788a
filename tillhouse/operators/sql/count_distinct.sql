SELECT product_id, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM kept_orders
GROUP BY product_id
