SELECT * EXCLUDE (amount)
FROM kept_orders
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id, product_id
    ORDER BY _ingested_at DESC, status DESC NULLS LAST, order_date DESC NULLS LAST, customer_id DESC,
        quantity DESC, unit_price DESC, discount_pct DESC
)
