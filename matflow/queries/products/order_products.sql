-- uses: family_orders, distinct_headers
SELECT order_id, lots, product, product_text, formula_id, status, order_date, family_quantity, amount, n_lots
FROM family_orders LEFT JOIN distinct_headers USING (product)
