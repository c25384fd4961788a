SELECT * EXCLUDE (refund)
FROM kept_returns
QUALIFY 1 = row_number() OVER (
    PARTITION BY return_id
    ORDER BY _ingested_at DESC, status DESC NULLS LAST, return_date DESC, refund_amount DESC, order_id DESC,
        product_id DESC NULLS LAST, reason DESC NULLS LAST
)
