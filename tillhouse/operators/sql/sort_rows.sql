SELECT order_date, gross_revenue FROM daily_revenue_summary ORDER BY order_date
