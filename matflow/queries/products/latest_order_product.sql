-- uses: prepack_notifications
SELECT *
FROM prepack_notifications
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY notified_at DESC NULLS LAST, product NULLS LAST) = 1
