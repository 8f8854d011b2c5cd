-- uses: typed_movements, origin_rows
SELECT material, description, count(DISTINCT order_id) AS n_orders,
       coalesce(sum(abs(quantity)), 0)::DOUBLE AS quantity,
       coalesce(sum(abs(amount)), 0)::DOUBLE AS amount,
       count(movement_id) AS n_movements
FROM typed_movements
WHERE is_issue AND NOT is_direct AND material IS NOT NULL AND description IS NOT NULL
  AND order_id IN (SELECT order_id FROM origin_rows)
GROUP BY ALL
