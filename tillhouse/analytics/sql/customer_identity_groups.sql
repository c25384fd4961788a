WITH RECURSIVE held AS (
    SELECT DISTINCT customer_id, email FROM kept_customers WHERE customer_id <> ''
), personal AS (
    SELECT * FROM held QUALIFY count(*) OVER (PARTITION BY email) <= 20
), reached AS (
    SELECT customer_id, customer_id AS other FROM held
    UNION
    SELECT reached.customer_id, b.customer_id
    FROM reached
    JOIN personal a ON a.customer_id = reached.other
    JOIN personal b USING (email)
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY customer_id
