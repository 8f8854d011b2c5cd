-- What each family order consumed per material, with exact totals.
-- uses: typed_movements, trace_consumption
SELECT order_id, material, description, unit,
       coalesce(sum(abs(quantity)), 0) AS quantity, coalesce(sum(abs(amount)), 0) AS amount,
       count(DISTINCT lot) AS n_lots, count(movement_id) AS n_movements,
       min(entry_date) AS first_date, max(entry_date) AS last_date,
       bool_or(is_direct)
           OR coalesce(material IN (SELECT material FROM trace_consumption WHERE is_inherited), false) AS is_family
FROM typed_movements
WHERE is_issue AND order_id IN (SELECT order_id FROM trace_consumption)
  AND material IS NOT NULL AND description IS NOT NULL AND unit IS NOT NULL
GROUP BY order_id, material, description, unit
