-- uses: typed_movements, origin_lots, lot_genealogy
WITH reached AS (
    SELECT g.lot, ancestor_lot AS seed_lot, hops
    FROM lot_genealogy g
    SEMI JOIN origin_lots seeds ON seeds.lot = g.ancestor_lot
    ANTI JOIN origin_lots own ON own.lot = g.lot
    QUALIFY row_number() OVER (PARTITION BY g.lot ORDER BY hops, ancestor_lot) = 1
)
SELECT reached.lot, seed_lot, hops, count(m.lot) AS n_rows, count(DISTINCT order_id) AS n_orders,
       coalesce(sum(abs(quantity)), 0)::DOUBLE AS quantity
FROM reached
LEFT JOIN (SELECT * FROM typed_movements WHERE is_consumption AND NOT is_direct) m ON m.lot = reached.lot
GROUP BY ALL
