-- uses: typed_movements, requested_lots, lot_genealogy, latest_order_product
WITH suspects AS (
    SELECT lot, lot AS ancestor_lot, 0 AS hops FROM requested_lots
    UNION
    SELECT lot, ancestor_lot, hops FROM lot_genealogy WHERE ancestor_lot IN (SELECT lot FROM requested_lots)
)
SELECT ancestor_lot AS lot, m.order_id, min(hops) AS hops, product,
       if(l.order_id IS NULL, 'PENDIENTE', 'PREEMPAQUE') AS status,
       min(entry_date) AS first_date, coalesce(sum(abs(quantity)), 0)::DOUBLE AS quantity
FROM suspects
JOIN typed_movements m ON m.lot = suspects.lot
LEFT JOIN latest_order_product l ON l.order_id = m.order_id
WHERE is_issue AND m.order_id <> '000000000000'
GROUP BY ALL
