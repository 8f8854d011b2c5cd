-- uses: origin_lots, origin_rows, family_orders, latest_order_product, distinct_headers, distinct_layers
-- uses: order_products, product_bom, order_bom, product_compositions, order_compositions
SELECT (SELECT count(*) FROM origin_lots) AS seed_lots,
       (SELECT count(*) FROM origin_rows) AS family_movements,
       (SELECT count(*) FROM family_orders) AS family_orders,
       (SELECT count(*) FROM latest_order_product) AS notified_orders,
       (SELECT count(DISTINCT product) FROM latest_order_product WHERE product <> '') AS notified_products,
       (SELECT count(*) FROM family_orders WHERE status = 'PREEMPAQUE') AS family_orders_notified,
       (SELECT count(*) FROM family_orders WHERE status = 'PENDIENTE') AS family_orders_pending,
       (SELECT count(DISTINCT product) FROM family_orders WHERE product <> '') AS family_products,
       (SELECT count(formula_id) FROM distinct_headers WHERE product IN (SELECT product FROM family_orders))
           AS headers_with_formula,
       (SELECT count(*) FROM distinct_layers WHERE product IN (SELECT product FROM family_orders)) AS layer_rows,
       (SELECT count(*) FROM order_products) AS order_product_rows,
       (SELECT count(*) FROM product_bom) AS product_bom_rows,
       (SELECT count(*) FROM order_bom) AS order_bom_rows,
       (SELECT count(*) FROM product_compositions) AS product_composition_rows,
       (SELECT count(*) FROM order_compositions) AS order_composition_rows,
       (SELECT count(DISTINCT composition) FROM product_compositions) AS n_compositions
