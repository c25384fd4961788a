SELECT product_id, sell_price, cost_price, margin_pct FROM kept_products
