-- uses: family_orders, latest_order_product, distinct_layers
WITH plans AS (
    SELECT product, count(*) FILTER (WHERE starts_with(layer_class, 'Z_Y3_')) AS planned_layers
    FROM distinct_layers
    GROUP BY product
)
SELECT order_id, plans.product, planned_layers,
       coalesce(f.family_rows, 0) AS family_rows, coalesce(f.family_quantity, 0) AS family_quantity,
       CASE WHEN f.family_rows IS NULL THEN 'MISSING'
            WHEN planned_layers = 0 THEN 'UNPLANNED'
            ELSE 'AS_PLANNED' END AS verdict
FROM latest_order_product JOIN plans USING (product) LEFT JOIN family_orders f USING (order_id)
WHERE order_id <> '000000000000' AND (planned_layers > 0 OR f.family_rows > 0)
