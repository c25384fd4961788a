SELECT order_date, cancelled_orders FROM daily_revenue_summary
