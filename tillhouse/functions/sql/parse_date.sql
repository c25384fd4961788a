SELECT return_id, r.return_date AS raw_value, month_first AS return_date
FROM raw_returns r
LEFT JOIN text_readings ON raw = r.return_date
