SELECT DISTINCT material::VARCHAR AS product, texto_breve_material AS product_text, zfor AS formula_id
FROM product_headers
