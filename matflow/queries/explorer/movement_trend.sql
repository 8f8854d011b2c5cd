-- uses: typed_movements
SELECT grain, period, count(movement_id) AS n_movements,
       coalesce(sum(abs(quantity)), 0)::DOUBLE AS quantity,
       coalesce(sum(abs(amount)), 0)::DOUBLE AS amount
FROM (SELECT *, unnest(['day', 'month']) AS grain, unnest([entry_date, month]) AS period FROM typed_movements)
WHERE is_issue AND period IS NOT NULL
GROUP BY ALL
