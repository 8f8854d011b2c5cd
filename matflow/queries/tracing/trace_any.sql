-- uses: flagged_movements
SELECT movement_id, entry_date, material, description, warehouse, lot, order_id, movement_type,
       quantity::DOUBLE AS quantity, amount::DOUBLE AS amount, is_direct
FROM flagged_movements
WHERE seeded_anywhere
