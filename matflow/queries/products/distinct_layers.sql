-- thickness_text is exact for thicknesses with up to eighteen digits on either side of the point.
SELECT DISTINCT material::VARCHAR AS product, posicion AS position, tipo AS layer_type, clase AS layer_class,
       espesor AS thickness, clave_formula AS formula_key, cantidad AS quantity,
       CASE WHEN espesor::VARCHAR NOT LIKE '%e%' THEN espesor::VARCHAR
            ELSE regexp_replace(TRY_CAST(espesor::VARCHAR AS DECIMAL(38, 18))::VARCHAR, '(\.[0-9]+?)0*$', '\1')
       END AS thickness_text
FROM bom_layers
WHERE tipo_posicion = 'K' AND material IS NOT NULL
