-- Every movement, with what each of the three lineage rules knows about its lot.
-- uses: typed_movements
SELECT *,
       coalesce(bool_or(is_direct AND warehouse = 'IM02') OVER same_lot, false) AS seeded_in_origin,
       bool_or(is_direct AND is_consumption) OVER same_lot
           AND coalesce(contains(lower(description), 'modmed'), false) AS carries_family,
       bool_or(is_direct) OVER same_lot AS seeded_anywhere
FROM typed_movements
WINDOW same_lot AS (PARTITION BY lot)
