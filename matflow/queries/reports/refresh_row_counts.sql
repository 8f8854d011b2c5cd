-- uses: extract_movements, extract_prepack_notifications
-- uses: trace_origin, lot_summary, lot_orders, companion_materials
-- uses: order_materials, order_summary, recipe_frequency
-- uses: order_products, product_bom, order_bom, product_compositions, order_compositions
SELECT 'extract_movements' AS table_name, count(*) AS n_rows FROM extract_movements
UNION ALL SELECT 'extract_prepack_notifications', count(*) FROM extract_prepack_notifications
UNION ALL SELECT 'trace_origin', count(*) FROM trace_origin
UNION ALL SELECT 'lot_summary', count(*) FROM lot_summary
UNION ALL SELECT 'lot_orders', count(*) FROM lot_orders
UNION ALL SELECT 'companion_materials', count(*) FROM companion_materials
UNION ALL SELECT 'order_materials', count(*) FROM order_materials
UNION ALL SELECT 'order_summary', count(*) FROM order_summary
UNION ALL SELECT 'recipe_frequency', count(*) FROM recipe_frequency
UNION ALL SELECT 'order_products', count(*) FROM order_products
UNION ALL SELECT 'product_bom', count(*) FROM product_bom
UNION ALL SELECT 'order_bom', count(*) FROM order_bom
UNION ALL SELECT 'product_compositions', count(*) FROM product_compositions
UNION ALL SELECT 'order_compositions', count(*) FROM order_compositions
