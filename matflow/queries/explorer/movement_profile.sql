-- uses: typed_movements
WITH counted AS (
    SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM material_movements
)
SELECT column_name,
       CASE column_name WHEN 'id' THEN 'bigint' WHEN 'processdate' THEN 'timestamp_ntz' ELSE 'string' END
           AS data_type,
       n_rows, n_rows - n_filled AS n_null,
       (SELECT min(entry_date) FROM typed_movements) AS first_date,
       (SELECT max(entry_date) FROM typed_movements) AS last_date
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_filled)
