WITH texts AS (
    SELECT DISTINCT unnest([cantidad, importe]) AS text FROM material_movements
), readable AS (
    SELECT text,
           replace(rtrim(regexp_replace(text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '-'), ',', '') AS body
    FROM texts
    WHERE regexp_full_match(body, '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?')
      AND TRY_CAST(body AS DECIMAL(24, 6)) IS NOT NULL
), checked AS (
    SELECT m.*, concat_ws(',',
        if(id IS NULL, 'missing_id', NULL),
        if(regexp_full_match(registrado_el, '[0-9]{8}') AND registrado_el NOT LIKE '0000%'
           AND try_strptime(registrado_el, '%Y%m%d') IS NOT NULL, NULL, 'bad_date'),
        if(q.text IS NULL, 'bad_quantity', NULL),
        if(a.text IS NULL, 'bad_amount', NULL),
        if(material || texto_mate || almacen || lote || orden || clase_mov || unidad IS NULL, 'missing_key', NULL)
    ) AS reasons
    FROM material_movements m
    LEFT JOIN readable q ON q.text = m.cantidad
    LEFT JOIN readable a ON a.text = m.importe
)
SELECT * FROM checked WHERE reasons <> ''
