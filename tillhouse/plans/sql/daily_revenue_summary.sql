SELECT * EXCLUDE (last_loaded_at) FROM incremental_daily_revenue
