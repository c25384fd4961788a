SELECT * EXCLUDE (_ingested_at, amount) FROM kept_orders
