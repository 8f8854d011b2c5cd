-- uses: distinct_layers
WITH ended AS (
    SELECT *, min(if(layer_type = 'PC', position, NULL)) OVER (PARTITION BY product) AS end_position
    FROM distinct_layers
), bounded AS (
    SELECT *, max(if(layer_type = 'SL' AND position < end_position, position, NULL))
                  OVER (PARTITION BY product) AS start_position
    FROM ended
)
SELECT product, start_position, end_position, position, layer_type, layer_class, thickness, formula_key, quantity,
       CASE WHEN starts_with(layer_class, 'Z_Y3_') THEN 'Y3'
            WHEN starts_with(layer_class, 'Z_PUMED_') THEN 'MODMED'
            ELSE 'OTRO' END AS kind
FROM bounded
WHERE position > start_position AND position < end_position
