-- uses: origin_rows
WITH reached AS (
    SELECT if(length(order_text) >= 12, order_text, lpad(order_text, 12, '0')) AS order_id,
           clv_model AS from_stage, min(date_notif) AS reached_at
    FROM (SELECT *, regexp_replace(orden, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS order_text
          FROM stage_notifications)
    WHERE clv_model IS NOT NULL AND date_notif IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT coalesce(order_id IN (SELECT order_id FROM origin_rows), false) AS is_family,
           from_stage, lead(from_stage) OVER route AS to_stage,
           (epoch_us(lead(reached_at) OVER route) - epoch_us(reached_at)) / 3600e6 AS hours
    FROM reached
    WHERE order_id <> '000000000000'
    WINDOW route AS (PARTITION BY order_id ORDER BY reached_at, from_stage)
)
SELECT is_family, from_stage, to_stage, count(*) AS n_orders, favg(hours) AS mean_hours,
       list_sort(list(hours))[(count(*) + 1) // 2] AS median_hours,
       list_sort(list(hours))[(9 * count(*) + 9) // 10] AS p90_hours
FROM steps
GROUP BY is_family, from_stage, to_stage
