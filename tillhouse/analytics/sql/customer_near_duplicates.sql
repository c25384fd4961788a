-- levenshtein() counts bytes here, so it only narrows the pairs down; the exact test is on characters.
SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, a.city, (x <> y)::INTEGER AS edit_distance
FROM (SELECT customer_id, city, full_name AS x FROM upsert_customers) a
JOIN (SELECT customer_id, city, full_name AS y FROM upsert_customers) b
    ON a.city = b.city AND a.customer_id < b.customer_id
WHERE CASE WHEN abs(length(x) - length(y)) <= 1 AND levenshtein(x, y) <= 4 THEN list_bool_or([
    left(x, i - 1) = left(y, i - 1)
        AND (substr(x, i + 1) IN (substr(y, i), substr(y, i + 1)) OR substr(x, i) = substr(y, i + 1))
    FOR i IN range(1, length(x) + 2)
]) END
