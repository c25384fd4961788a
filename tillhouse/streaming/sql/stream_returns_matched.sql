SELECT
    return_id, r.order_id, r.product_id, refund_amount, r._ingested_at AS return_loaded_at,
    customer_id, net_revenue, o._ingested_at AS order_loaded_at
FROM kept_returns r
LEFT JOIN kept_orders o ON o.order_id = r.order_id AND o.product_id = r.product_id
    AND r._ingested_at BETWEEN o._ingested_at - INTERVAL 7 DAY AND o._ingested_at + INTERVAL 60 DAY
