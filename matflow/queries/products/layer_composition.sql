-- uses: distinct_layers, layers_between
WITH described AS (
    SELECT *, format('P{}:{}/{}({})', position, coalesce(layer_type, '?'), coalesce(thickness_text, '?'), kind) AS text
    FROM layers_between
    LEFT JOIN (SELECT DISTINCT thickness, thickness_text FROM distinct_layers) USING (thickness)
)
SELECT product, start_position, end_position, count(*) AS n_between,
       count(*) FILTER (WHERE kind = 'Y3') AS n_family,
       count(*) FILTER (WHERE kind = 'MODMED') AS n_carrier,
       count(*) FILTER (WHERE kind = 'OTRO') AS n_other,
       concat_ws('+', 'Y3x' || nullif(n_family, 0), 'MODMEDx' || nullif(n_carrier, 0),
                 'OTROSx' || nullif(n_other, 0)) AS composition,
       string_agg(text, ' | ' ORDER BY position, text) AS layers,
       coalesce(string_agg(DISTINCT layer_class, ' | ' ORDER BY layer_class), '') AS classes
FROM described
GROUP BY product, start_position, end_position
