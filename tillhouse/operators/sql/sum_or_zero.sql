SELECT product_id, coalesce(sum(refund) FILTER (status = 'approved'), 0)::DOUBLE AS approved_refunds
FROM kept_returns
GROUP BY product_id
