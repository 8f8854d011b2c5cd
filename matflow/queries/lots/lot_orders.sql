-- uses: origin_rows, prepack_notifications
SELECT lot, description, order_id, warehouse,
       if(order_id IN (SELECT order_id FROM prepack_notifications), 'PREEMPAQUE', 'PENDIENTE') AS status,
       min(entry_date) AS order_date, coalesce(sum(abs(quantity)), 0)::DOUBLE AS family_quantity
FROM origin_rows
WHERE lot IS NOT NULL AND description IS NOT NULL AND order_id IS NOT NULL AND warehouse IS NOT NULL
GROUP BY lot, description, order_id, warehouse
