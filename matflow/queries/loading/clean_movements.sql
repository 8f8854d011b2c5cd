-- uses: typed_movements
SELECT movement_id, material, description, warehouse, lot, order_id, movement_type, unit,
       quantity::DOUBLE AS quantity, amount::DOUBLE AS amount, entry_date, year, month
FROM typed_movements
