-- uses: typed_movements
WITH items AS (
    SELECT order_id, material, count(*) OVER (PARTITION BY material) AS n_baskets
    FROM typed_movements
    WHERE is_issue AND order_id <> '000000000000' AND material IS NOT NULL
    GROUP BY order_id, material
)
SELECT a.material AS material_a, b.material AS material_b, count(*) AS n_orders,
       a.n_baskets AS orders_a, b.n_baskets AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.n_baskets * b.n_baskets) AS lift
FROM items a JOIN items b USING (order_id)
WHERE a.material < b.material
GROUP BY a.material, b.material, a.n_baskets, b.n_baskets
HAVING count(*) >= 2
