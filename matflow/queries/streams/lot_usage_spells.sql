-- uses: typed_movements
WITH gaps AS (
    SELECT *, entry_date - lag(entry_date) OVER (PARTITION BY lot ORDER BY entry_date) AS idle_days
    FROM typed_movements
    WHERE is_issue AND entry_date IS NOT NULL AND regexp_matches(lot, '[^\pZ\t-\r\x85]')
), numbered AS (
    SELECT *, count(*) FILTER (WHERE idle_days > 7) OVER (PARTITION BY lot ORDER BY entry_date) AS spell FROM gaps
)
SELECT lot, min(entry_date) AS first_date, max(entry_date) AS last_date, count(*) AS n_rows,
       coalesce(sum(abs(quantity)), 0)::DOUBLE AS quantity
FROM numbered
GROUP BY lot, spell
