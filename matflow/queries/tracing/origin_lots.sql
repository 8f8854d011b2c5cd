-- uses: typed_movements
SELECT DISTINCT lot FROM typed_movements WHERE is_direct AND warehouse = 'IM02'
