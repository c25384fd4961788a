SELECT customer_id, city, order_id, net_revenue, return_count
FROM kept_customers
LEFT JOIN join_orders_returns USING (customer_id)
