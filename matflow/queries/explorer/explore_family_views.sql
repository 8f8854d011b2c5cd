-- uses: flagged_movements
WITH found AS (
    SELECT *,
           unnest(['lot', 'order_id', 'year', 'month', 'description']) AS group_by,
           unnest([lot, order_id, year::VARCHAR, strftime(month, '%Y-%m'), description]) AS group_value
    FROM flagged_movements
    WHERE seeded_anywhere AND warehouse = 'PP04' AND entry_date IS NOT NULL AND description IS NOT NULL
), totals AS (
    SELECT group_by, group_value, count(movement_id) AS n_movements,
           coalesce(sum(abs(quantity)), 0) AS total_quantity, coalesce(sum(abs(amount)), 0) AS total_amount,
           count(DISTINCT order_id) AS n_orders
    FROM found
    WHERE group_value IS NOT NULL
    GROUP BY group_by, group_value
), scored AS (
    SELECT *, unnest(['quantity', 'amount_billions', 'n_movements']) AS metric,
           unnest([total_quantity, total_amount, n_movements]) AS score
    FROM totals
)
SELECT group_by, metric,
       (row_number() OVER (PARTITION BY group_by, metric ORDER BY score DESC, group_value))::INTEGER AS rank,
       group_value, n_movements,
       -- Four places, half to even.
       (floor(total_quantity * 10000)
           + (total_quantity * 10000 % 2 >= 1.5 OR total_quantity * 10000 % 1 > 0.5)::INTEGER)::DOUBLE / 10000
           AS quantity,
       (floor(total_amount * 0.00001)
           + (total_amount * 0.00001 % 2 >= 1.5 OR total_amount * 0.00001 % 1 > 0.5)::INTEGER)::DOUBLE / 10000
           AS amount_billions,
       n_orders
FROM scored
QUALIFY rank <= 20
