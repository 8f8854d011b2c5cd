SELECT CASE WHEN length(order_text) >= 12 THEN order_text ELSE lpad(order_text, 12, '0') END AS orden,
       clv_model, txt_material, date_notif, anulado, zfer
FROM (SELECT *, regexp_replace(orden, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS order_text
      FROM stage_notifications)
WHERE clv_model = 'PREEMPQ'
