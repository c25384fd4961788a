SELECT * FROM daily_revenue_summary
