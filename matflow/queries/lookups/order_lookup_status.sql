-- uses: typed_movements, requested_orders, prepack_notifications
SELECT request_id, order_id,
       if(order_id IN (SELECT order_id FROM prepack_notifications), 'PREEMPAQUE', 'PENDIENTE') AS status,
       min(entry_date) AS first_date, max(entry_date) AS last_date
FROM requested_orders JOIN typed_movements USING (order_id)
GROUP BY request_id, order_id
