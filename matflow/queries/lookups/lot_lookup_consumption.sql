-- uses: typed_movements, requested_lots
WITH places AS (
    SELECT lot, string_agg(warehouse || '=' || n, ' | ' ORDER BY warehouse) AS shares
    FROM (SELECT lot, warehouse, count(*) AS n FROM typed_movements WHERE is_issue GROUP BY ALL)
    GROUP BY lot
)
SELECT request_id, lot,
       coalesce(string_agg(DISTINCT description, ' | ' ORDER BY description), '') AS descriptions,
       count(*) AS n_rows, count(DISTINCT order_id) AS n_orders,
       coalesce(sum(abs(quantity)), 0)::DOUBLE AS quantity,
       coalesce(sum(abs(amount)), 0)::DOUBLE AS amount,
       coalesce(shares, '') AS warehouses
FROM requested_lots JOIN typed_movements USING (lot) JOIN places USING (lot)
WHERE is_issue
GROUP BY ALL
