-- uses: product_compositions
SELECT product, product_text, formula_id, start_position, end_position, n_family, n_carrier, composition, layers
FROM product_compositions
WHERE composition IN ('Y3x2+MODMEDx1', 'Y3x2')
