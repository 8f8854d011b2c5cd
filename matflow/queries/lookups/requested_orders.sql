SELECT request_id, CASE WHEN length(text) >= 12 THEN text ELSE lpad(text, 12, '0') END AS order_id
FROM (SELECT *, regexp_replace(search_text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS text
      FROM lookup_requests)
WHERE kind = 'ORDEN' AND order_id <> '000000000000'
