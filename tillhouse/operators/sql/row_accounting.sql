SELECT *, rows_in - rows_out AS bad_rows
FROM (VALUES
    ('orders', (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM kept_orders)),
    ('products', (SELECT count(*) FROM raw_products), (SELECT count(*) FROM kept_products)),
    ('customers', (SELECT count(*) FROM raw_customers), (SELECT count(*) FROM kept_customers)),
    ('returns', (SELECT count(*) FROM raw_returns), (SELECT count(*) FROM kept_returns))
) AS counts(entity, rows_in, rows_out)
