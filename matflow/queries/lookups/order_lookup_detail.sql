-- uses: typed_movements, requested_orders
SELECT request_id, order_id, material, description, lot, unit,
       coalesce(sum(abs(quantity)), 0)::DOUBLE AS quantity, count(movement_id) AS n_movements,
       is_direct AS is_family
FROM requested_orders JOIN typed_movements USING (order_id)
WHERE material IS NOT NULL AND description IS NOT NULL AND lot IS NOT NULL AND unit IS NOT NULL
GROUP BY ALL
