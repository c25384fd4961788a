SELECT category, count(*) AS product_rows, sum(stock_qty)::BIGINT AS stock_qty FROM kept_products GROUP BY category
