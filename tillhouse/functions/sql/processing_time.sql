SELECT order_id, _ingested_at, TIMESTAMP '2025-02-01 08:00:00' AS _silver_at FROM kept_orders
