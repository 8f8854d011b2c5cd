-- uses: ranked_versions
WITH texts AS (
    SELECT DISTINCT unnest([cantidad, importe]) AS text FROM ranked_versions
), numbers AS (
    SELECT text, regexp_replace(text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS stripped,
           replace(rtrim(stripped, '-'), ',', '') AS body,
           CASE WHEN regexp_full_match(body, '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?')
                THEN TRY_CAST(body AS DECIMAL(24, 6)) * if(stripped LIKE '%-', -1, 1) END AS number
    FROM texts
), valued AS (
    SELECT v.*, coalesce(q.number, 0) AS quantity, coalesce(a.number, 0) AS amount
    FROM ranked_versions v
    LEFT JOIN numbers q ON q.text = v.cantidad
    LEFT JOIN numbers a ON a.text = v.importe
), compared AS (
    SELECT n.id, if(o.id IS NULL, 'NEW', 'CHANGED') AS change_type,
           if(o.id IS NULL, '', concat_ws(',',
               if(n.mandt IS DISTINCT FROM o.mandt, 'mandt', NULL),
               if(n.doc_material IS DISTINCT FROM o.doc_material, 'doc_material', NULL),
               if(n.posicion IS DISTINCT FROM o.posicion, 'posicion', NULL),
               if(n.registrado_el IS DISTINCT FROM o.registrado_el, 'registrado_el', NULL),
               if(n.hora IS DISTINCT FROM o.hora, 'hora', NULL),
               if(n.fecha_conta IS DISTINCT FROM o.fecha_conta, 'fecha_conta', NULL),
               if(n.operacion IS DISTINCT FROM o.operacion, 'operacion', NULL),
               if(n.material IS DISTINCT FROM o.material, 'material', NULL),
               if(n.texto_mate IS DISTINCT FROM o.texto_mate, 'texto_mate', NULL),
               if(n.almacen IS DISTINCT FROM o.almacen, 'almacen', NULL),
               if(n.lote IS DISTINCT FROM o.lote, 'lote', NULL),
               if(n.orden IS DISTINCT FROM o.orden, 'orden', NULL),
               if(n.clase_mov IS DISTINCT FROM o.clase_mov, 'clase_mov', NULL),
               if(n.usuario IS DISTINCT FROM o.usuario, 'usuario', NULL),
               if(n.cantidad IS DISTINCT FROM o.cantidad, 'cantidad', NULL),
               if(n.unidad IS DISTINCT FROM o.unidad, 'unidad', NULL),
               if(n.importe IS DISTINCT FROM o.importe, 'importe', NULL),
               if(n.moneda IS DISTINCT FROM o.moneda, 'moneda', NULL),
               if(n.centro IS DISTINCT FROM o.centro, 'centro', NULL))) AS changed_columns,
           (n.quantity - coalesce(o.quantity, 0))::DOUBLE AS quantity_change,
           (n.amount - coalesce(o.amount, 0))::DOUBLE AS amount_change
    FROM (SELECT * FROM valued WHERE place = 1) n
    LEFT JOIN (SELECT * FROM valued WHERE in_snapshot QUALIFY place = min(place) OVER (PARTITION BY id)) o
           ON o.id = n.id
)
SELECT * FROM compared WHERE change_type = 'NEW' OR changed_columns <> ''
