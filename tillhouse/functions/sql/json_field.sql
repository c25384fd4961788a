SELECT record_id, document ->> '$.email' AS email, document ->> '$.address.zone' AS zone
FROM valid_documents
WHERE entity = 'customers'
