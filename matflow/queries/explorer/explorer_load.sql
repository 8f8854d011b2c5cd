-- uses: typed_movements, trace_any, prepack_notifications
SELECT *
FROM (
    SELECT 'year' AS facet, year::VARCHAR AS facet_value FROM typed_movements
    UNION SELECT 'description', description FROM typed_movements
    UNION SELECT 'family_description', description FROM trace_any
    UNION SELECT 'family_warehouse', warehouse FROM trace_any
    UNION SELECT 'n_rows', count(*)::VARCHAR FROM typed_movements
    UNION SELECT 'first_year', min(year)::VARCHAR FROM typed_movements
    UNION SELECT 'last_year', max(year)::VARCHAR FROM typed_movements
    UNION SELECT 'notified_orders', count(DISTINCT order_id)::VARCHAR FROM prepack_notifications
)
WHERE facet_value IS NOT NULL
