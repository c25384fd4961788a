SELECT city, tier, count(*) AS customer_rows
FROM kept_customers
WHERE city IS NOT NULL AND tier IS NOT NULL
GROUP BY ALL
