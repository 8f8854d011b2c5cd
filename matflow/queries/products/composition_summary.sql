-- uses: family_orders, layer_composition
SELECT composition, count(DISTINCT product) AS n_products, count(*) AS n_orders,
       min(order_date) AS first_date, max(order_date) AS last_date
FROM family_orders JOIN layer_composition USING (product)
GROUP BY composition
