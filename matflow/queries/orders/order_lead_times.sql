-- uses: order_milestones, origin_rows
WITH cohorts AS (
    SELECT date_trunc('month', start_date)::DATE AS month,
           coalesce(order_id IN (SELECT order_id FROM origin_rows), false) AS is_family,
           count(*) AS n_orders, count(packed_date) AS n_packed, avg(packed_date - start_date) AS mean_days,
           list_sort(list(packed_date - start_date), 'ASC', 'NULLS LAST') AS days
    FROM order_milestones
    GROUP BY 1, 2
)
SELECT month, is_family, n_orders, n_packed, mean_days,
       days[(n_packed + 1) // 2]::INTEGER AS median_days,
       days[(9 * n_packed + 9) // 10]::INTEGER AS p90_days
FROM cohorts
