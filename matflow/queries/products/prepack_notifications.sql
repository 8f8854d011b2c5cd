-- uses: extract_prepack_notifications
SELECT orden AS order_id,
       CASE WHEN regexp_full_match(code, '0+') THEN '0'
            WHEN regexp_full_match(code, '[0-9]+') THEN ltrim(code, '0')
            ELSE code END AS product,
       date_notif AS notified_at
FROM (SELECT *, regexp_replace(zfer, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS code
      FROM extract_prepack_notifications)
WHERE orden IS NOT NULL
