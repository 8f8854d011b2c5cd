-- Every load of a movement; among those of one id, the smallest place wins.
SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY processdate DESC NULLS LAST, id DESC NULLS LAST, mandt DESC NULLS LAST,
             doc_material DESC NULLS LAST, posicion DESC NULLS LAST, registrado_el DESC NULLS LAST,
             hora DESC NULLS LAST, fecha_conta DESC NULLS LAST, operacion DESC NULLS LAST,
             material DESC NULLS LAST, texto_mate DESC NULLS LAST, almacen DESC NULLS LAST,
             lote DESC NULLS LAST, orden DESC NULLS LAST, clase_mov DESC NULLS LAST,
             usuario DESC NULLS LAST, cantidad DESC NULLS LAST, unidad DESC NULLS LAST,
             importe DESC NULLS LAST, moneda DESC NULLS LAST, centro DESC NULLS LAST
) AS place
FROM (SELECT *, true AS in_snapshot FROM material_movements UNION ALL SELECT *, false FROM movement_updates)
WHERE id IS NOT NULL
