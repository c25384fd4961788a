SELECT
    record_id,
    regexp_replace(replace(lower(json_type(document)), 'varchar', 'string'), 'u?bigint|double', 'number') AS json_type,
    document ->> 'status' AS status
FROM valid_documents
