-- uses: typed_movements
WITH priced AS (
    SELECT movement_id, material, unit, currency, year, order_id, lot,
           quantity::DOUBLE AS quantity, amount::DOUBLE AS amount,
           abs(amount::DOUBLE / quantity::DOUBLE) AS unit_cost
    FROM typed_movements
    WHERE is_issue AND year IS NOT NULL AND material IS NOT NULL AND unit IS NOT NULL AND currency IS NOT NULL
      AND amount IS NOT NULL AND quantity <> 0
)
SELECT *, median(unit_cost) OVER (PARTITION BY material, unit, currency, year) AS median_cost
FROM priced
-- A ratio of exactly five is no outlier, even if the division is off in its last digit.
QUALIFY unit_cost > 5.00000000000001 * median_cost OR 5.00000000000001 * unit_cost < median_cost
