-- uses: material_lines
SELECT * REPLACE (quantity::DOUBLE AS quantity, amount::DOUBLE AS amount) FROM material_lines
