SELECT customer_id, avg_order_value FROM stream_customer_totals
