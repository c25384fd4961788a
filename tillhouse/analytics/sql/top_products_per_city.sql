SELECT
    city,
    (row_number() OVER (PARTITION BY city ORDER BY sum(amount) DESC, product_id))::INTEGER AS city_rank,
    product_id,
    sum(amount)::DOUBLE AS revenue,
    sum(quantity)::BIGINT AS units_sold
FROM described_lines
WHERE status = 'completed' AND city IS NOT NULL
GROUP BY city, product_id
QUALIFY city_rank <= 5
