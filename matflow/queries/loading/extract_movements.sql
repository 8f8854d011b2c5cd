SELECT * FROM material_movements
