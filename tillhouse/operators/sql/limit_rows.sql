SELECT order_date, gross_revenue FROM daily_revenue_summary ORDER BY gross_revenue DESC, order_date LIMIT 3
