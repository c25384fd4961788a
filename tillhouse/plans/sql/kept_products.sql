-- Cleaned products with their load time.
SELECT
    * EXCLUDE (_source_file, _ingested_at),
    round_even((sell_price - cost_price) / nullif(sell_price, 0) * 100 * 100, 0) / 100 AS margin_pct,
    _ingested_at
FROM typed_products
WHERE product_id IS NOT NULL AND product_name IS NOT NULL
