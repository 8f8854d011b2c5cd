-- uses: material_lines, prepack_notifications
SELECT order_id, min(first_date) AS order_date, count(*) AS n_materials,
       coalesce(string_agg(description, ' | ' ORDER BY description) FILTER (WHERE is_family), '')
           AS family_materials,
       coalesce(string_agg(description, ' | ' ORDER BY description) FILTER (WHERE NOT is_family), '')
           AS other_materials,
       sum(amount)::DOUBLE AS amount,
       coalesce(sum(quantity) FILTER (WHERE is_family), 0)::DOUBLE AS family_quantity,
       sum(quantity)::DOUBLE AS total_quantity,
       if(order_id IN (SELECT order_id FROM prepack_notifications), 'PREEMPAQUE', 'PENDIENTE') AS status
FROM material_lines
GROUP BY order_id
