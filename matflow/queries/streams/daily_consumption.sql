-- uses: typed_movements
SELECT entry_date, material, movement_type, count(movement_id) AS n_movements,
       coalesce(sum(abs(quantity)), 0)::DOUBLE AS quantity,
       coalesce(sum(abs(amount)), 0)::DOUBLE AS amount
FROM typed_movements
WHERE is_issue AND entry_date IS NOT NULL AND material IS NOT NULL
GROUP BY ALL
