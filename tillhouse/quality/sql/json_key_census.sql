WITH RECURSIVE paths AS (
    SELECT entity, document, '' AS key_path FROM valid_documents
    UNION ALL
    SELECT entity, document, key_path || '/' || replace(replace(name, '~', '~0'), '/', '~1')
    FROM (SELECT *, unnest(json_keys(document, if(key_path = '', '$', key_path))) AS name FROM paths)
), typed AS (
    SELECT entity, key_path, lower(json_type(document, if(key_path = '', '$', key_path))) AS kind FROM paths
)
SELECT
    entity,
    key_path,
    coalesce(regexp_replace(replace(kind, 'varchar', 'string'), 'u?bigint|double', 'number'), 'invalid') AS json_type,
    count(*) AS records
FROM typed
GROUP BY ALL
