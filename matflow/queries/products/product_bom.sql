-- uses: family_orders, distinct_headers, distinct_layers
SELECT product, product_text, formula_id, position, layer_type, layer_class, thickness, formula_key, quantity
FROM distinct_layers LEFT JOIN distinct_headers USING (product)
WHERE product IN (SELECT product FROM family_orders)
