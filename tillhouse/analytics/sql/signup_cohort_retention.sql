SELECT
    cohort_month,
    date_diff('month', cohort_month, date_trunc('month', order_date))::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT customer_id) / cohort_size AS retention,
    sum(amount)::DOUBLE AS revenue
FROM described_lines
JOIN (
    SELECT date_trunc('month', signup_date)::DATE AS cohort_month, count(*) AS cohort_size
    FROM upsert_customers
    GROUP BY 1
) ON cohort_month = date_trunc('month', signup_date)
WHERE order_date >= cohort_month
GROUP BY 1, 2, 3
