WITH checked AS (
    SELECT
        entity, column_name, value, cleaned, count(*) AS n,
        CASE
            WHEN column_name = 'order_date' THEN day_first IS NOT NULL
            WHEN column_name IN ('signup_date', 'return_date') THEN month_first IS NOT NULL
            WHEN column_name = 'is_active' THEN flag IS NOT NULL
            WHEN column_name SIMILAR TO 'quantity|stock_qty|discount_pct|refund_amount|.*_price' THEN number IS NOT NULL
        END AS parses
    FROM raw_cells
    LEFT JOIN text_readings ON raw = value
    GROUP BY ALL
)
SELECT
    entity,
    column_name,
    coalesce(sum(n) FILTER (parses), 0)::BIGINT AS parsed,
    coalesce(sum(n) FILTER (cleaned IS NULL), 0)::BIGINT AS missing,
    coalesce(sum(n) FILTER (NOT parses AND cleaned IS NOT NULL), 0)::BIGINT AS malformed,
    first(value ORDER BY n DESC, value) FILTER (NOT parses AND cleaned IS NOT NULL) AS top_malformed
FROM checked
WHERE parses IS NOT NULL
GROUP BY ALL
