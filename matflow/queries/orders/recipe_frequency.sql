-- uses: order_recipes
SELECT recipe, count(*) AS n_orders FROM order_recipes GROUP BY recipe
