SELECT product_id, category, order_id, quantity, net_revenue
FROM kept_products
LEFT JOIN kept_orders USING (product_id)
