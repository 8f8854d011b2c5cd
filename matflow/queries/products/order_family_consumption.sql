-- uses: family_orders
SELECT order_id, order_date, family_rows, family_quantity, amount, lots, n_lots FROM family_orders
