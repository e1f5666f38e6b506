WITH l AS (SELECT order_id, COUNT(*) AS ln FROM trade_orders WHERE order_id IS NOT NULL GROUP BY order_id),
r1 AS (SELECT order_id, COUNT(*) AS rn FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id),
r2 AS (SELECT order_id, COUNT(*) AS rn FROM payments WHERE order_id IS NOT NULL GROUP BY order_id),
m AS (
  SELECT 'order_lines' AS t, l.order_id, l.ln, r1.rn FROM l JOIN r1 ON r1.order_id = l.order_id
  UNION ALL SELECT 'payments', l.order_id, l.ln, r2.rn FROM l JOIN r2 ON r2.order_id = l.order_id
), names AS (SELECT * FROM (VALUES ('order_lines'), ('payments')) v(t))
SELECT names.t AS right_table, CAST((SELECT COUNT(*) FROM trade_orders) AS BIGINT) AS left_rows,
       CAST(COALESCE(SUM(m.ln * m.rn), 0) AS BIGINT) AS joined_rows,
       CAST(COUNT(*) FILTER (WHERE m.rn > 1) AS BIGINT) AS fanned_keys,
       CAST(COALESCE(MAX(m.rn), 0) AS BIGINT) AS max_multiplier,
       CAST(arg_max(m.order_id, m.rn * 1e12 - m.order_id) AS BIGINT) AS top_key
FROM names LEFT JOIN m ON m.t = names.t GROUP BY names.t
