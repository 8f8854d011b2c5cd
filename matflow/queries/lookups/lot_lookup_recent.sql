-- uses: typed_movements, requested_lots
WITH newest AS (
    SELECT *, row_number() OVER (
        PARTITION BY lot
        ORDER BY entry_date DESC NULLS LAST, movement_id NULLS LAST, description NULLS LAST, order_id NULLS LAST,
                 movement_type, warehouse NULLS LAST, quantity NULLS LAST, amount NULLS LAST
    ) AS place
    FROM typed_movements
    WHERE is_issue
)
SELECT request_id, lot, place::INTEGER AS rank, movement_id, entry_date, description, order_id, movement_type,
       warehouse, quantity::DOUBLE AS quantity, amount::DOUBLE AS amount
FROM requested_lots JOIN newest USING (lot)
WHERE place <= 30
