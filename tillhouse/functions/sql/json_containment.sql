SELECT record_id, entity
FROM valid_documents
WHERE (document ->> '$.shipping.method') = 'express'
    AND json_type(document, '$.tags') = 'ARRAY'
    AND list_contains(document ->> '$.tags[*]', 'gift')
