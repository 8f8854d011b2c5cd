-- uses: typed_movements
WITH named AS (
    SELECT * FROM typed_movements WHERE is_direct AND month IS NOT NULL
), grid AS (
    SELECT unnest((SELECT list(DISTINCT month ORDER BY month DESC)[:24] FROM named)) AS month, description
    FROM (SELECT DISTINCT description FROM named)
)
SELECT month, description, coalesce(sum(abs(quantity)), 0)::DOUBLE AS quantity
FROM grid LEFT JOIN named USING (month, description)
GROUP BY ALL
