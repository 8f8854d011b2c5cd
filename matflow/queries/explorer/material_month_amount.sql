-- uses: typed_movements
SELECT material, month, sum(abs(amount))::DOUBLE AS amount FROM typed_movements GROUP BY material, month
