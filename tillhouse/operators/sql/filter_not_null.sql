SELECT order_id, order_date, net_revenue FROM kept_orders WHERE order_date IS NOT NULL
