-- uses: recipe_members, latest_order_product
WITH sequenced AS (
    SELECT product, order_id, order_date, members,
           lag(order_id) OVER in_turn AS previous_order_id, lag(members) OVER in_turn AS earlier
    FROM recipe_members JOIN latest_order_product USING (order_id)
    WHERE order_id <> '000000000000' AND order_date IS NOT NULL AND product <> ''
    WINDOW in_turn AS (PARTITION BY product ORDER BY order_date, order_id)
)
SELECT product, order_id, order_date, previous_order_id,
       coalesce(array_to_string([m FOR m IN members IF NOT list_contains(earlier, m)], ' + '), '') AS added,
       coalesce(array_to_string([m FOR m IN earlier IF NOT list_contains(members, m)], ' + '), '') AS removed
FROM sequenced
WHERE previous_order_id IS NOT NULL AND members <> earlier
