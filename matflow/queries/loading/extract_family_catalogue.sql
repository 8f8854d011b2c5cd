-- uses: family_orders
SELECT DISTINCT 'product_headers' AS source_table, material, zfor, texto_breve_material
FROM product_headers
WHERE material::VARCHAR IN (SELECT product FROM family_orders)
UNION ALL BY NAME
SELECT DISTINCT 'bom_layers' AS source_table, material, posicion, tipo, espesor, clave_formula, cantidad, clase
FROM bom_layers
WHERE tipo_posicion = 'K' AND material::VARCHAR IN (SELECT product FROM family_orders)
