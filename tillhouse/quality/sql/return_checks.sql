SELECT
    return_id, order_id, product_id, refund_amount, total::DOUBLE AS paid,
    CASE
        WHEN order_id NOT IN (SELECT order_id FROM kept_orders) THEN 'unknown_order'
        WHEN total IS NULL THEN 'product_not_in_order'
        WHEN return_date::DATE < first_day THEN 'before_order'
        WHEN refund - total > 0.01 THEN 'refund_exceeds_paid'
    END AS problem
FROM kept_returns
LEFT JOIN (
    SELECT order_id, product_id, sum(amount) AS total, min(order_date)::DATE AS first_day FROM kept_orders GROUP BY ALL
) USING (order_id, product_id)
WHERE problem IS NOT NULL
