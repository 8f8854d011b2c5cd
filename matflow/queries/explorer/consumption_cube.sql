-- uses: typed_movements
SELECT grouping(year, warehouse, movement_type, material)::INTEGER AS rolled_up,
       year, warehouse, movement_type, material, count(movement_id) AS n_movements,
       coalesce(sum(abs(quantity)), 0)::DOUBLE AS quantity,
       coalesce(sum(abs(amount)), 0)::DOUBLE AS amount,
       count(DISTINCT order_id) AS n_orders
FROM typed_movements
WHERE is_issue
GROUP BY CUBE (year, warehouse, movement_type, material)
HAVING count(*) > 0
