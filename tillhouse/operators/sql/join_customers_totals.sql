SELECT customer_id, tier, total_orders, lifetime_value FROM customer_lifetime_value
