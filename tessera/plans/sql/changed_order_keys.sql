SELECT order_id, CAST(COUNT(*) AS INTEGER) AS drivers FROM (
  SELECT DISTINCT order_id, 'o' AS d FROM trade_orders
  WHERE update_time >= TIMESTAMP '2024-12-01' AND update_time < TIMESTAMP '2025-01-01'
  UNION ALL
  SELECT DISTINCT order_id, 'l' FROM order_lines
  WHERE update_time >= TIMESTAMP '2024-12-01' AND update_time < TIMESTAMP '2025-01-01'
  UNION ALL
  SELECT DISTINCT order_id, 'p' FROM payments
  WHERE update_time >= TIMESTAMP '2024-12-01' AND update_time < TIMESTAMP '2025-01-01'
) u WHERE order_id IS NOT NULL GROUP BY order_id
