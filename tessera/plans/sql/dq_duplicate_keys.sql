SELECT order_id, line_id, CAST(COUNT(*) AS BIGINT) AS rows FROM order_lines GROUP BY order_id, line_id HAVING COUNT(*) > 1
