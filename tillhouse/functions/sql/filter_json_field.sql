SELECT record_id, document ->> '$.order_id' AS order_id, document ->> '$.unit_price' AS unit_price
FROM valid_documents
WHERE entity = 'orders' AND (document ->> '$.status') = 'completed'
