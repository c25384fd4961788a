SELECT order_id, order_date, order_date::DATE AS order_day FROM kept_orders
