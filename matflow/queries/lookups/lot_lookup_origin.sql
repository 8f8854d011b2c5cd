-- uses: typed_movements, requested_lots
SELECT request_id, lot,
       (row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, description))::INTEGER AS rank,
       description, count(*) AS n_rows, bool_or(is_direct) OVER (PARTITION BY request_id) AS is_family
FROM requested_lots JOIN typed_movements USING (lot)
WHERE warehouse = 'IM02' AND description IS NOT NULL
GROUP BY request_id, lot, description, is_direct
QUALIFY rank <= 5
