WITH l AS (
  SELECT order_id, line_id, MIN(product_id) AS product_id, CAST(SUM(qty) AS DECIMAL(28,4)) AS qty,
         CAST(SUM(COALESCE(line_amt, 0)) AS DECIMAL(28,2)) AS line_amt, COUNT(*) AS line_rows
  FROM order_lines WHERE del_flag = 'N' GROUP BY order_id, line_id
)
SELECT l.order_id, l.line_id, o.cust_id, o.shop_id, l.product_id, l.qty, l.line_amt,
       CAST(l.line_rows AS BIGINT) AS line_rows
FROM l JOIN trade_orders o ON o.order_id = l.order_id AND o.del_flag = 'N'
