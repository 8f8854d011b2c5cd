SELECT *, count(*) OVER (PARTITION BY mandt, doc_material, posicion) AS n_copies
FROM material_movements
WHERE mandt IS NOT NULL AND doc_material IS NOT NULL AND posicion IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY mandt, doc_material, posicion
    ORDER BY processdate DESC NULLS LAST, id DESC NULLS LAST, mandt DESC NULLS LAST,
             doc_material DESC NULLS LAST, posicion DESC NULLS LAST, registrado_el DESC NULLS LAST,
             hora DESC NULLS LAST, fecha_conta DESC NULLS LAST, operacion DESC NULLS LAST,
             material DESC NULLS LAST, texto_mate DESC NULLS LAST, almacen DESC NULLS LAST,
             lote DESC NULLS LAST, orden DESC NULLS LAST, clase_mov DESC NULLS LAST,
             usuario DESC NULLS LAST, cantidad DESC NULLS LAST, unidad DESC NULLS LAST,
             importe DESC NULLS LAST, moneda DESC NULLS LAST, centro DESC NULLS LAST
) = 1
UNION ALL
SELECT *, 1 FROM material_movements WHERE mandt IS NULL OR doc_material IS NULL OR posicion IS NULL
