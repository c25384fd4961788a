WITH states AS (
    SELECT customer_id, city, tier, _ingested_at AS valid_from
    FROM kept_customers
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, _ingested_at ORDER BY city DESC NULLS LAST, tier DESC NULLS LAST
    )
), starts AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
    QUALIFY row_number() OVER w = 1 OR city IS DISTINCT FROM lag(city) OVER w OR tier IS DISTINCT FROM lag(tier) OVER w
)
SELECT
    customer_id, (row_number() OVER w)::INTEGER AS version_no, city, tier, valid_from,
    lead(valid_from) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
