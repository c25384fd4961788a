SELECT order_id, count(*) AS return_count FROM kept_returns GROUP BY ALL
