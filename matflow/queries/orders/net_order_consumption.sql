-- uses: typed_movements
SELECT order_id, material,
       coalesce(sum(abs(quantity)) FILTER (WHERE is_issue), 0)::DOUBLE AS issued_quantity,
       coalesce(sum(abs(quantity)) FILTER (WHERE NOT is_issue), 0)::DOUBLE AS reversed_quantity,
       coalesce(sum(if(is_issue, abs(quantity), -abs(quantity))), 0)::DOUBLE AS net_quantity,
       coalesce(sum(if(is_issue, abs(amount), -abs(amount))), 0)::DOUBLE AS net_amount
FROM typed_movements
WHERE movement_type IN ('261', '201', '262', '202') AND order_id IS NOT NULL AND material IS NOT NULL
GROUP BY ALL
