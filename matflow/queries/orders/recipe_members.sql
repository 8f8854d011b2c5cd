-- uses: material_lines
SELECT order_id, min(first_date) AS order_date, list(DISTINCT description ORDER BY description) AS members
FROM material_lines
GROUP BY order_id
