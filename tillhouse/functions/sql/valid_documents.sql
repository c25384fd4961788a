-- The raw records with their JSON, which is null where the text is not valid.
SELECT record_id, entity, CASE WHEN json_valid(raw_data) THEN raw_data END::JSON AS document FROM raw_records
