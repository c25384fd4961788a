WITH named AS (
    SELECT
        file_path,
        octet_length(file_bytes) AS size_bytes,
        unnest(regexp_extract(file_path, '^([^/]*)/([^/]+)\.([^./]+)$', ['folder', 'stem', 'suffix']))
    FROM landing_files
)
SELECT
    file_path,
    lower(suffix) AS extension,
    CASE WHEN extension IN ('json', 'txt') THEN 'semi_structured' ELSE 'structured' END AS route,
    translate(lower(stem), '- ', '__') AS table_name,
    size_bytes,
    count(*) OVER (PARTITION BY folder, table_name) > 1 AS collides
FROM named
WHERE lower(suffix) IN ('csv', 'xlsx', 'xls', 'json', 'txt')
