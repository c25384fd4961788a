-- Cleaned returns with their load time, and their refund once more as a decimal.
SELECT * EXCLUDE (_source_file), refund_amount::DECIMAL(28, 6) AS refund
FROM typed_returns
WHERE return_id IS NOT NULL AND return_date IS NOT NULL AND order_id IS NOT NULL
