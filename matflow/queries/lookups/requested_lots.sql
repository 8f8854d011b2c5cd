SELECT request_id, regexp_replace(search_text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS lot
FROM lookup_requests
WHERE kind = 'LOTE' AND lot <> ''
