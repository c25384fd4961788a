SELECT * EXCLUDE (_ingested_at) FROM kept_products
