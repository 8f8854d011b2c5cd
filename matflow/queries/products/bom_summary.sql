-- uses: distinct_layers
SELECT product, count(position) AS n_layers,
       coalesce(string_agg(DISTINCT layer_type, ' | ' ORDER BY layer_type), '') AS layer_types,
       coalesce(string_agg(DISTINCT layer_class, ' | ' ORDER BY layer_class), '') AS layer_classes,
       coalesce(string_agg(thickness_text, ' | ' ORDER BY thickness) FILTER (WHERE copy = 1), '') AS thicknesses,
       coalesce(string_agg(DISTINCT formula_key, ' | ' ORDER BY formula_key), '') AS formula_keys
FROM (SELECT *, row_number() OVER (PARTITION BY product, thickness) AS copy FROM distinct_layers)
GROUP BY product
