-- uses: origin_rows
SELECT lot, material, description, lineage,
       min(entry_date) AS first_date, max(entry_date) AS last_date,
       (max(entry_date) - min(entry_date))::INTEGER AS days_in_use,
       count(DISTINCT order_id) AS n_orders, count(movement_id) AS n_movements,
       coalesce(sum(abs(quantity)), 0)::DOUBLE AS quantity,
       coalesce(sum(abs(amount)), 0)::DOUBLE AS amount
FROM origin_rows
WHERE lot IS NOT NULL AND material IS NOT NULL AND description IS NOT NULL
GROUP BY ALL
