-- uses: order_products, product_compositions
SELECT order_id, product, o.product_text, composition, n_family, n_carrier,
       status, order_date, family_quantity, amount, lots, n_lots
FROM order_products o LEFT JOIN product_compositions USING (product)
