-- Every distinct text of the columns that cleaning touches, with what each rule makes of it.
WITH texts AS (
    SELECT unnest([customer_id, quantity, unit_price, order_date, status, discount_pct]) AS raw FROM raw_orders
    UNION SELECT unnest([product_name, category, cost_price, sell_price, stock_qty, is_active]) FROM raw_products
    UNION SELECT unnest([full_name, email, city, signup_date, tier]) FROM raw_customers
    UNION SELECT unnest([return_date, reason, refund_amount, status]) FROM raw_returns
), stripped AS (
    SELECT raw, regexp_replace(raw, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS bare
    FROM texts
), read AS (
    SELECT
        raw,
        CASE WHEN bare NOT IN ('', 'None', 'nan', 'NaN', 'NULL', '<NA>') THEN bare END AS cleaned,
        CASE WHEN regexp_full_match(raw, '[\t-\r ]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\t-\r ]*')
            AND isfinite(try_cast(bare AS DOUBLE)) THEN try_cast(bare AS DOUBLE) END AS number,
        CASE WHEN regexp_full_match(bare, '\d{4}-\d\d?-\d\d?([ T]\d\d?:\d\d?:\d\d?)?|\d{4}/\d\d?/\d\d?')
            THEN try_strptime(bare, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y/%m/%d'])
        END AS year_first,
        CASE WHEN regexp_full_match(bare, '\d\d?-\d\d?-\d{4}|\d\d?/\d\d?/\d{4}') THEN bare END AS year_last,
        raw = bare AS unpadded
    FROM stripped
)
SELECT
    raw,
    cleaned,
    array_to_string(
        [upper(run[1]) || lower(run[2:])
         FOR run IN regexp_extract_all(cleaned, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+')], ''
    ) AS titled,
    CASE upper(cleaned) WHEN 'YES' THEN true WHEN 'NO' THEN false END AS flag,
    number,
    CASE WHEN regexp_full_match(raw, '[+-]?\d+') THEN try_cast(raw AS BIGINT)
        ELSE try_cast(trunc(number) AS BIGINT) END AS whole,
    CASE WHEN unpadded THEN coalesce(year_first, try_strptime(year_last, ['%d-%m-%Y', '%d/%m/%Y'])) END AS day_first,
    coalesce(year_first, try_strptime(year_last, ['%m-%d-%Y', '%m/%d/%Y'])) AS month_first
FROM read
