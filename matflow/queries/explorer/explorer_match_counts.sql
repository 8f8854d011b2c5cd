-- uses: flagged_movements
WITH counted AS (
    SELECT 'explore_movements' AS ranking, 'description' AS group_by, count(*) AS n_rows,
           count(DISTINCT description) AS n_groups
    FROM flagged_movements
    WHERE is_issue AND entry_date IS NOT NULL
    UNION ALL
    SELECT 'explore_family', 'lot', count(*), count(DISTINCT lot)
    FROM flagged_movements
    WHERE seeded_anywhere AND warehouse = 'PP04' AND entry_date IS NOT NULL AND description IS NOT NULL
    UNION ALL
    SELECT 'explore_movements_search',
           unnest(['description', 'material', 'year', 'month', 'movement_type', 'lot', 'order_id']), count(*),
           unnest([count(DISTINCT description), count(DISTINCT material), count(DISTINCT year), count(DISTINCT month),
                   count(DISTINCT movement_type), count(DISTINCT lot), count(DISTINCT order_id)])
    FROM flagged_movements
    WHERE movement_type = '261' AND year BETWEEN 2022 AND 2025 AND regexp_matches(description, 'y3|modmed', 'i')
)
SELECT *, least(n_groups, 20) AS n_shown FROM counted
