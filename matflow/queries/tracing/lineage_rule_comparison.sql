-- uses: flagged_movements
SELECT material,
       is_consumption AND (is_direct OR seeded_in_origin) AS in_origin,
       is_consumption AND (is_direct OR carries_family) AS in_consumption,
       count(*) AS n_rows, count(DISTINCT order_id) AS n_orders, count(DISTINCT lot) AS n_lots,
       coalesce(sum(abs(quantity)), 0)::DOUBLE AS quantity
FROM flagged_movements
WHERE seeded_anywhere
GROUP BY ALL
