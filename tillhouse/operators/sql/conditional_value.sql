SELECT order_id, status, if(status = 'completed', net_revenue, 0) AS completed_revenue FROM kept_orders
