-- Cleaned order lines with their current product and customer.
SELECT o.*, category, supplier, city, tier, signup_date
FROM kept_orders o
LEFT JOIN upsert_products USING (product_id)
LEFT JOIN upsert_customers USING (customer_id)
