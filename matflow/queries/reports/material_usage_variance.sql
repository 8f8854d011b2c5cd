-- uses: typed_movements, latest_order_product, distinct_layers
WITH finished AS (
    SELECT order_id, product, sum(quantity)::DOUBLE AS pieces
    FROM latest_order_product JOIN typed_movements USING (order_id)
    WHERE order_id <> '000000000000' AND movement_type = '101' AND material = product
      AND product IN (SELECT product FROM distinct_layers)
    GROUP BY ALL
    HAVING sum(quantity) > 0
), kinds AS (
    SELECT material::VARCHAR AS material, tipo AS layer_type, espesor AS thickness
    FROM material_master
    WHERE tipo IS NOT NULL AND espesor IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY material ORDER BY tipo, espesor) = 1
), planned AS (
    SELECT order_id, layer_type, thickness, any_value(pieces) * sum(quantity) AS planned
    FROM finished JOIN distinct_layers USING (product)
    WHERE layer_type IS NOT NULL AND thickness IS NOT NULL
    GROUP BY ALL
), consumed AS (
    SELECT order_id, layer_type, thickness, sum(if(is_issue, abs(quantity), -abs(quantity)))::DOUBLE AS consumed
    FROM typed_movements JOIN kinds USING (material)
    WHERE movement_type IN ('261', '201', '262', '202') AND unit = 'M2'
    GROUP BY ALL
)
SELECT order_id, product, layer_type, thickness, pieces,
       coalesce(planned, 0) AS planned_quantity, coalesce(consumed, 0) AS actual_quantity,
       actual_quantity / nullif(planned_quantity, 0) AS usage_ratio
FROM planned FULL JOIN consumed USING (order_id, layer_type, thickness) JOIN finished USING (order_id)
