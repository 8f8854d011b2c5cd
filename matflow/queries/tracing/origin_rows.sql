-- uses: flagged_movements
SELECT *, seeded_in_origin AS is_inherited, if(is_direct, 'DIRECTO', 'MODMED_LOTE_Y3') AS lineage
FROM flagged_movements
WHERE is_consumption AND (is_direct OR seeded_in_origin)
