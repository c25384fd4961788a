SELECT order_id, product_id, unit_price FROM kept_orders
