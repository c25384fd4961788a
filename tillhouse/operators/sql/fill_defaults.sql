SELECT order_id, customer_id, quantity, discount_pct FROM typed_orders
