-- The row that counts for each product in each load.
SELECT *
FROM kept_products
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_id, _ingested_at
    ORDER BY product_name DESC, category DESC NULLS LAST, cost_price DESC NULLS LAST, sell_price DESC NULLS LAST,
        stock_qty DESC, supplier DESC NULLS LAST, is_active DESC NULLS LAST
)
