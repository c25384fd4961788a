SELECT customer_id, city, order_id, net_revenue
FROM kept_customers
LEFT JOIN kept_orders USING (customer_id)
