-- uses: typed_movements, requested_lots, latest_order_product
SELECT lot, m.order_id, product, if(l.order_id IS NULL, 'PENDIENTE', 'PREEMPAQUE') AS status,
       min(entry_date) AS first_date, coalesce(sum(abs(quantity)), 0)::DOUBLE AS quantity
FROM typed_movements m LEFT JOIN latest_order_product l ON l.order_id = m.order_id
WHERE is_issue AND m.order_id <> '000000000000' AND lot IN (SELECT lot FROM requested_lots)
GROUP BY ALL
