-- The movements with padded order ids, exact decimal numbers and dates.
WITH stripped AS (
    SELECT *,
           regexp_replace(orden, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS order_text,
           regexp_replace(cantidad, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS quantity_text,
           regexp_replace(importe, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS amount_text
    FROM material_movements
), bodies AS (
    SELECT *,
           replace(rtrim(quantity_text, '-'), ',', '') AS quantity_body,
           replace(rtrim(amount_text, '-'), ',', '') AS amount_body,
           CASE WHEN regexp_full_match(registrado_el, '[0-9]{8}') AND registrado_el NOT LIKE '0000%'
                THEN try_strptime(registrado_el, '%Y%m%d')::DATE END AS entry_date
    FROM stripped
)
SELECT id AS movement_id, material, texto_mate AS description, almacen AS warehouse, lote AS lot,
       CASE WHEN length(order_text) >= 12 THEN order_text ELSE lpad(order_text, 12, '0') END AS order_id,
       clase_mov AS movement_type, unidad AS unit,
       CASE WHEN regexp_full_match(quantity_body, '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?')
            THEN TRY_CAST(quantity_body AS DECIMAL(24, 6)) * if(quantity_text LIKE '%-', -1, 1)
       END::DECIMAL(24, 6) AS quantity,
       CASE WHEN regexp_full_match(amount_body, '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?')
            THEN TRY_CAST(amount_body AS DECIMAL(24, 6)) * if(amount_text LIKE '%-', -1, 1)
       END::DECIMAL(24, 6) AS amount,
       entry_date, year(entry_date)::INTEGER AS year, date_trunc('month', entry_date)::DATE AS month,
       mandt, doc_material, moneda AS currency,
       coalesce(contains(lower(texto_mate), 'y3'), false) AS is_direct,
       coalesce(clase_mov IN ('261', '201'), false) AS is_issue,
       coalesce(clase_mov IN ('261', '201') AND almacen IN ('IM01', 'PP04'), false) AS is_consumption
FROM bodies
