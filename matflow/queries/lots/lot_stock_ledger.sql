-- uses: typed_movements
SELECT lot, entry_date,
       coalesce(sum(abs(quantity)) FILTER (WHERE quantity > 0), 0)::DOUBLE AS quantity_in,
       coalesce(sum(abs(quantity)) FILTER (WHERE quantity < 0), 0)::DOUBLE AS quantity_out,
       (sum(sum(quantity)) OVER (PARTITION BY lot ORDER BY entry_date))::DOUBLE AS balance
FROM typed_movements
WHERE entry_date IS NOT NULL AND quantity IS NOT NULL AND regexp_matches(lot, '[^\pZ\t-\r\x85]')
GROUP BY lot, entry_date
