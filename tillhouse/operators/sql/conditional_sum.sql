SELECT order_date, completed_revenue FROM daily_revenue_summary
