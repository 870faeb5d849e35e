-- Feed documents that cannot be landed, with the reason.
SELECT doc_id, fetched_at,
       CASE WHEN NOT json_valid(body) THEN 'invalid_json' ELSE 'no_records' END AS reason
FROM feed_documents
WHERE NOT json_valid(body) OR COALESCE(json_type(body, '$.records'), 'NULL') <> 'ARRAY'
