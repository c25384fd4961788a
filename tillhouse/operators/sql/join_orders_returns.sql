SELECT
    order_id, customer_id, net_revenue,
    (SELECT count(*) FROM kept_returns r WHERE r.order_id = o.order_id) AS return_count
FROM kept_orders o
