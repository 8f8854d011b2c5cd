-- uses: typed_movements
WITH totals AS (
    SELECT material, count(movement_id) AS n_movements,
           coalesce(sum(abs(quantity)), 0) AS quantity, coalesce(sum(abs(amount)), 0) AS amount
    FROM typed_movements
    WHERE is_issue AND entry_date IS NOT NULL AND material IS NOT NULL
    GROUP BY material
)
SELECT metric, (row_number() OVER (PARTITION BY metric ORDER BY score DESC, material))::INTEGER AS rank,
       material, n_movements, quantity::DOUBLE AS quantity, amount::DOUBLE AS amount
FROM (SELECT *, unnest(['quantity', 'amount']) AS metric, unnest([quantity, amount]) AS score FROM totals)
QUALIFY rank <= 20
