-- Every raw return after the cleaning rules, before any is rejected.
SELECT
    return_id,
    order_id,
    product_id,
    (SELECT month_first FROM text_readings WHERE raw = r.return_date) AS return_date,
    (SELECT cleaned FROM text_readings WHERE raw = r.reason) AS reason,
    coalesce((SELECT number FROM text_readings WHERE raw = r.refund_amount), 0) AS refund_amount,
    (SELECT lower(cleaned) FROM text_readings WHERE raw = r.status) AS status,
    _source_file,
    _ingested_at
FROM raw_returns r
