-- uses: flagged_movements
WITH totals AS (
    SELECT lot, count(movement_id) AS n_movements,
           coalesce(sum(abs(quantity)), 0) AS total_quantity, coalesce(sum(abs(amount)), 0) AS total_amount,
           count(DISTINCT order_id) AS n_orders
    FROM flagged_movements
    WHERE seeded_anywhere AND warehouse = 'PP04'
      AND entry_date IS NOT NULL AND description IS NOT NULL AND lot IS NOT NULL
    GROUP BY lot
)
SELECT (row_number() OVER (ORDER BY total_quantity DESC, lot))::INTEGER AS rank, lot, n_movements,
       -- Four places, half to even.
       (floor(total_quantity * 10000)
           + (total_quantity * 10000 % 2 >= 1.5 OR total_quantity * 10000 % 1 > 0.5)::INTEGER)::DOUBLE / 10000
           AS quantity,
       (floor(total_amount * 0.00001)
           + (total_amount * 0.00001 % 2 >= 1.5 OR total_amount * 0.00001 % 1 > 0.5)::INTEGER)::DOUBLE / 10000
           AS amount_billions,
       n_orders
FROM totals
QUALIFY rank <= 20
