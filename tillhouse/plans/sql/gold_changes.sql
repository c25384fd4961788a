SELECT 'insert' AS change_type, * FROM (FROM customer_lifetime_value EXCEPT ALL FROM customer_value_before_december)
UNION ALL
SELECT 'delete', * FROM (FROM customer_value_before_december EXCEPT ALL FROM customer_lifetime_value)
