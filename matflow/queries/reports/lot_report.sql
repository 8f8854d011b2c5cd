-- uses: origin_lots, origin_rows, lot_summary, lot_orders, companion_materials
SELECT (SELECT count(*) FROM origin_lots) AS seed_lots,
       (SELECT count(*) FROM origin_rows) AS family_movements,
       (SELECT count(*) FROM origin_rows WHERE is_direct) AS direct_movements,
       (SELECT count(*) FROM origin_rows WHERE is_inherited) AS inherited_movements,
       (SELECT count(DISTINCT lot) FROM origin_rows) AS family_lots,
       (SELECT count(DISTINCT order_id) FROM origin_rows) AS family_orders,
       (SELECT count(*) FROM lot_summary) AS lot_summary_rows,
       (SELECT count(*) FROM lot_orders) AS lot_order_rows,
       (SELECT count(*) FROM companion_materials) AS companion_rows,
       (SELECT count(*) FROM lot_summary WHERE n_orders = 1) AS single_order_rows,
       (SELECT count(*) FROM lot_summary WHERE n_orders > 10) AS over_ten_order_rows,
       (SELECT max(n_orders) FROM lot_summary) AS max_orders
