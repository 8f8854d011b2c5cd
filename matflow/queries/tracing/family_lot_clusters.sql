-- uses: origin_rows
WITH RECURSIVE used AS (
    SELECT DISTINCT order_id, lot
    FROM origin_rows
    WHERE order_id <> '000000000000' AND regexp_matches(lot, '[^\pZ\t-\r\x85]')
), links AS (
    SELECT DISTINCT a.lot, b.lot AS other FROM used a JOIN used b USING (order_id)
), connected(lot, other) AS (
    SELECT lot, other FROM links
    UNION
    SELECT connected.lot, links.other FROM connected JOIN links ON links.lot = connected.other
), members AS (
    SELECT lot, min(other) AS cluster_id FROM connected GROUP BY lot
), sizes AS (
    SELECT cluster_id, count(DISTINCT lot) AS n_lots, count(DISTINCT order_id) AS n_orders
    FROM members JOIN used USING (lot)
    GROUP BY cluster_id
)
SELECT lot, cluster_id, n_lots, n_orders FROM members JOIN sizes USING (cluster_id)
