SELECT
    entity,
    column_name,
    sum(n)::BIGINT AS total_rows,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
    coalesce(sum(n) FILTER (
        regexp_full_match(value, '[\t-\r\x1c-\x1f\x85\pZ]*(None|nan|NaN|NULL|<NA>)?[\t-\r\x1c-\x1f\x85\pZ]*')
    ), 0)::BIGINT AS null_like_rows,
    count(value) AS distinct_values,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM (SELECT *, count(*) AS n FROM raw_cells GROUP BY ALL)
GROUP BY ALL
