-- uses: typed_movements, prepack_notifications, distinct_headers, distinct_layers
WITH notified AS (
    SELECT order_id, nullif(product, '') AS product FROM prepack_notifications WHERE order_id <> '000000000000'
), named AS (
    SELECT DISTINCT product FROM notified WHERE product IS NOT NULL
)
SELECT 'order_without_movements' AS problem, order_id AS subject
FROM notified ANTI JOIN typed_movements USING (order_id)
UNION
SELECT 'order_many_products', order_id FROM notified GROUP BY order_id HAVING count(DISTINCT product) > 1
UNION
SELECT 'product_without_header', product FROM named ANTI JOIN distinct_headers USING (product)
UNION
SELECT 'product_many_headers', product
FROM named JOIN distinct_headers USING (product) GROUP BY product HAVING count(*) > 1
UNION
SELECT 'product_without_layers', product FROM named ANTI JOIN distinct_layers USING (product)
