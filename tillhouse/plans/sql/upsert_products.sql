SELECT * FROM product_versions QUALIFY _ingested_at = max(_ingested_at) OVER (PARTITION BY product_id)
