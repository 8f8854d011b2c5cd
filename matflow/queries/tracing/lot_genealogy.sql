-- uses: typed_movements
WITH RECURSIVE transfers AS (
    SELECT * FROM typed_movements WHERE movement_type = '309' AND regexp_matches(lot, '[^\pZ\t-\r\x85]')
), feeds AS (
    SELECT DISTINCT giving.lot AS source, taking.lot AS target
    FROM transfers giving JOIN transfers taking USING (mandt, doc_material)
    WHERE giving.quantity < 0 AND taking.quantity > 0 AND giving.lot <> taking.lot
), chains(source, target, hops) AS (
    SELECT source, target, 1 FROM feeds
    UNION
    SELECT chains.source, feeds.target, hops + 1
    FROM chains JOIN feeds ON feeds.source = chains.target
    WHERE feeds.target <> chains.source AND hops < (SELECT count(*) FROM feeds)
)
SELECT target AS lot, source AS ancestor_lot, min(hops) AS hops FROM chains GROUP BY ALL
