SELECT
    product_id,
    times_ordered,
    coalesce(returned, 0) AS orders_returned,
    orders_returned / times_ordered AS return_rate,
    coalesce(refunded, 0)::DOUBLE AS approved_refunds,
    (revenue - coalesce(refunded, 0))::DOUBLE AS revenue_after_refunds
FROM (
    SELECT product_id, count(DISTINCT order_id) AS times_ordered, sum(amount) AS revenue FROM kept_orders GROUP BY ALL
)
LEFT JOIN (
    SELECT product_id, count(DISTINCT order_id) AS returned, sum(refund) FILTER (status = 'approved') AS refunded
    FROM kept_returns
    SEMI JOIN kept_orders USING (order_id, product_id)
    GROUP BY ALL
) USING (product_id)
