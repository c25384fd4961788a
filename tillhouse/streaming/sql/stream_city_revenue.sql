SELECT city, date_trunc('week', order_date)::DATE AS week_start, count(*) AS order_rows, sum(amount)::DOUBLE AS revenue
FROM kept_orders
JOIN upsert_customers USING (customer_id)
WHERE city IS NOT NULL AND order_date IS NOT NULL
GROUP BY ALL
