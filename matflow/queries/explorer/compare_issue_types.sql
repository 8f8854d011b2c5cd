-- uses: typed_movements
SELECT movement_type, count(movement_id) AS n_movements,
       coalesce(sum(abs(quantity)), 0)::DOUBLE AS quantity,
       coalesce(sum(abs(amount)), 0)::DOUBLE AS amount
FROM typed_movements
WHERE is_issue
GROUP BY movement_type
