-- Each family order with its consumption, status and product.
-- uses: origin_rows, latest_order_product
SELECT f.order_id, coalesce(string_agg(DISTINCT lot, ' | ' ORDER BY lot), '') AS lots, product,
       if(l.order_id IS NULL, 'PENDIENTE', 'PREEMPAQUE') AS status, min(entry_date) AS order_date,
       coalesce(sum(abs(quantity)), 0)::DOUBLE AS family_quantity,
       coalesce(sum(abs(amount)), 0)::DOUBLE AS amount,
       count(DISTINCT lot) AS n_lots, count(*) AS family_rows
FROM origin_rows f LEFT JOIN latest_order_product l ON l.order_id = f.order_id
WHERE f.order_id IS NOT NULL
GROUP BY ALL
