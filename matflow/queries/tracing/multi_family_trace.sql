-- uses: typed_movements
WITH named AS (
    SELECT *, coalesce(contains(lower(description), family), false) AS names_it
    FROM (SELECT *, unnest(['y3', 'pvb', 'modmed']) AS family FROM typed_movements)
), seeded AS (
    SELECT *, bool_or(names_it AND warehouse = 'IM02') OVER (PARTITION BY family, lot) AS is_seeded FROM named
)
SELECT family, month,
       count(*) FILTER (WHERE names_it) AS n_direct,
       count(*) FILTER (WHERE NOT names_it) AS n_hidden,
       coalesce(sum(abs(quantity)) FILTER (WHERE names_it), 0)::DOUBLE AS direct_quantity,
       coalesce(sum(abs(quantity)) FILTER (WHERE NOT names_it), 0)::DOUBLE AS hidden_quantity,
       count(DISTINCT order_id) AS n_orders, count(DISTINCT lot) AS n_lots
FROM seeded
WHERE is_consumption AND month IS NOT NULL AND (names_it OR is_seeded)
GROUP BY ALL
