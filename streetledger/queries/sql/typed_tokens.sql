SELECT DISTINCT lookup_id, regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+') AS typed
FROM lookups
WHERE kind = 'search'
