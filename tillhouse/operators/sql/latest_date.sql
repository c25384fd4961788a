SELECT customer_id, max(order_date) AS last_order_date FROM kept_orders GROUP BY customer_id
