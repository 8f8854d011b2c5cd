-- uses: material_lines
WITH items AS (
    SELECT DISTINCT order_id, description FROM material_lines WHERE order_id <> '000000000000'
), taken AS (
    SELECT count(DISTINCT order_id) AS n FROM items
), singles AS (
    SELECT order_id, description AS item
    FROM items
    QUALIFY 100 * count(*) OVER (PARTITION BY description) >= (SELECT n FROM taken)
), pairs AS (
    SELECT order_id, [a.item, b.item] AS members FROM singles a JOIN singles b USING (order_id) WHERE a.item < b.item
), triples AS (
    SELECT order_id, members || [item] AS members FROM pairs JOIN singles USING (order_id) WHERE members[2] < item
), quadruples AS (
    SELECT order_id, members || [item] AS members FROM triples JOIN singles USING (order_id) WHERE members[3] < item
)
SELECT array_to_string(members, ' + ') AS materials, len(members)::INTEGER AS n_materials,
       count(*) AS n_orders, count(*) / (SELECT n FROM taken) AS support
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
GROUP BY members
HAVING count(*) >= 2 AND 100 * count(*) >= (SELECT n FROM taken)
