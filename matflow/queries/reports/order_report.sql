-- uses: trace_consumption, order_materials, order_summary, recipe_frequency
SELECT (SELECT count(DISTINCT order_id) FROM trace_consumption WHERE is_direct) AS direct_orders,
       (SELECT count(DISTINCT order_id) FROM trace_consumption WHERE is_inherited) AS inherited_orders,
       (SELECT count(DISTINCT order_id) FROM trace_consumption) AS family_orders,
       (SELECT count(*) FROM order_materials) AS detail_rows,
       (SELECT count(*) FROM order_summary) AS summary_rows,
       (SELECT count(*) FROM recipe_frequency) AS recipe_rows
