WITH o AS (SELECT order_id, order_status, update_time FROM trade_orders WHERE update_time < TIMESTAMP '2025-01-01'),
l AS (SELECT order_id, COUNT(*) AS n, MAX(update_time) AS last_u FROM order_lines
      WHERE update_time < TIMESTAMP '2025-01-01' GROUP BY order_id)
SELECT COALESCE(o.order_id, l.order_id) AS order_id, o.order_status, o.update_time AS order_update_time,
       CAST(COALESCE(l.n, 0) AS BIGINT) AS line_count, l.last_u AS last_line_update
FROM o FULL OUTER JOIN l ON l.order_id = o.order_id
