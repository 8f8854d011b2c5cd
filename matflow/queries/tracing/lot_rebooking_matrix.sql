-- uses: typed_movements
WITH known AS (
    SELECT * FROM typed_movements WHERE material IS NOT NULL AND regexp_matches(lot, '[^\pZ\t-\r\x85]')
), origins AS (
    SELECT lot, material AS origin_material
    FROM known
    WHERE warehouse = 'IM02'
    GROUP BY lot, material
    QUALIFY row_number() OVER (PARTITION BY lot ORDER BY count(*) DESC, material) = 1
)
SELECT origin_material, material AS booked_material, count(*) AS n_rows,
       count(DISTINCT lot) AS n_lots, count(DISTINCT order_id) AS n_orders,
       coalesce(sum(abs(quantity)), 0)::DOUBLE AS quantity,
       coalesce(sum(abs(amount)), 0)::DOUBLE AS amount
FROM known JOIN origins USING (lot)
WHERE is_consumption AND material <> origin_material
GROUP BY ALL
