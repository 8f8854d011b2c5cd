-- uses: order_milestones
WITH changes AS (
    SELECT start_date AS day, 1 AS started, 0 AS closed FROM order_milestones
    UNION ALL
    SELECT greatest(start_date, packed_date), 0, 1 FROM order_milestones WHERE packed_date IS NOT NULL
)
SELECT day, sum(started)::BIGINT AS n_started, sum(closed)::BIGINT AS n_closed,
       (sum(sum(started - closed)) OVER (ORDER BY day))::BIGINT AS n_pending
FROM changes
GROUP BY day
