SELECT COLUMNS('^[^_]') FROM raw_customers
