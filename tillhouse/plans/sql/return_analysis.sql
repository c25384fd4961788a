SELECT
    reason,
    status AS return_status,
    count(*) AS return_count,
    round_even(sum(refund)::DOUBLE * 100, 0) / 100 AS total_refunded,
    round_even(sum(refund)::DOUBLE / count(*) * 100, 0) / 100 AS avg_refund
FROM kept_returns
WHERE reason IS NOT NULL AND status IS NOT NULL
GROUP BY ALL
