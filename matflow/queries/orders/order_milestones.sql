-- uses: typed_movements, prepack_notifications
SELECT order_id, start_date, packed_date
FROM (SELECT order_id, min(entry_date) AS start_date FROM typed_movements WHERE is_issue GROUP BY order_id)
LEFT JOIN (SELECT order_id, min(notified_at)::DATE AS packed_date FROM prepack_notifications GROUP BY order_id)
    USING (order_id)
WHERE order_id <> '000000000000' AND start_date IS NOT NULL
