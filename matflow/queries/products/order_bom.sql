-- uses: order_products, bom_summary
SELECT order_id, product, formula_id, status, order_date, family_quantity,
       n_layers, layer_types, layer_classes, thicknesses, formula_keys
FROM order_products LEFT JOIN bom_summary USING (product)
