-- uses: typed_movements, latest_order_product
SELECT m.order_id, if(l.order_id IS NULL, 'PENDIENTE', 'PREEMPAQUE') AS status, product, notified_at,
       min(entry_date) AS first_date, max(entry_date) AS last_date, count(*) AS n_rows,
       coalesce(sum(abs(amount)), 0)::DOUBLE AS amount
FROM typed_movements m LEFT JOIN latest_order_product l ON l.order_id = m.order_id
WHERE is_issue AND m.order_id <> '000000000000'
GROUP BY ALL
