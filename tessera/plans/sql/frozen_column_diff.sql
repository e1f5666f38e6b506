WITH old AS (
  SELECT o.order_id, o.cust_id,
         CAST(COALESCE((SELECT SUM(COALESCE(l.line_amt, 0)) FROM order_lines l
                        WHERE l.order_id = o.order_id AND l.del_flag = 'N'), 0) AS DECIMAL(18,2)) AS total_amount
  FROM trade_orders o WHERE o.del_flag = 'N'
), b AS (SELECT old.* FROM old JOIN payments p ON p.order_id = old.order_id),
ob AS (SELECT * FROM old EXCEPT SELECT * FROM b)
SELECT 'A' AS variant, CAST(0 AS BIGINT) AS only_old, CAST(0 AS BIGINT) AS only_new, CAST(0 AS BIGINT) AS dup_new, '' AS samples
UNION ALL
SELECT 'B', (SELECT COUNT(*) FROM ob), (SELECT COUNT(*) FROM (SELECT * FROM b EXCEPT SELECT * FROM old) x),
       (SELECT COUNT(*) FROM b) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM b) y),
       COALESCE((SELECT string_agg(CAST(order_id AS VARCHAR), ',' ORDER BY order_id)
                 FROM (SELECT order_id FROM ob ORDER BY order_id LIMIT 5) z), '')
