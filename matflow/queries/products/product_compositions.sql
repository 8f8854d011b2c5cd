-- uses: family_orders, distinct_headers, layer_composition
SELECT product, product_text, formula_id, start_position, end_position,
       n_between, n_family, n_carrier, n_other, composition, layers, classes
FROM layer_composition LEFT JOIN distinct_headers USING (product)
WHERE product IN (SELECT product FROM family_orders)
