-- Cleaned order lines with their load time, and their revenue once more as a decimal.
SELECT
    * EXCLUDE (_source_file, _ingested_at),
    round_even(unit_price * quantity * (1 - discount_pct / 100) * 100, 0) / 100 AS net_revenue,
    _ingested_at,
    net_revenue::DECIMAL(18, 2) AS amount
FROM typed_orders
WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND unit_price IS NOT NULL
