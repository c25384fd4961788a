SELECT order_id, unit_price, quantity, discount_pct, net_revenue FROM kept_orders
