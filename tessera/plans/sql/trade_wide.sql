WITH p AS (
  SELECT order_id,
         COALESCE(SUM(CASE WHEN pay_amount > 0 THEN pay_amount END), 0) AS paid_amount,
         COALESCE(-SUM(CASE WHEN pay_amount < 0 THEN pay_amount END), 0) AS refund_amount,
         COUNT(*) AS pay_count, MAX(pay_time) AS last_pay_time
  FROM payments WHERE order_id IS NOT NULL GROUP BY order_id
), l AS (
  SELECT order_id, COUNT(*) AS line_count, COUNT(ship_time) AS shipped_lines,
         MIN(ship_time) AS first_ship_time, MAX(ship_time) AS last_ship_time
  FROM order_lines WHERE del_flag = 'N' GROUP BY order_id
), t AS (
  SELECT order_id, product_id FROM (
    SELECT order_id, product_id,
           ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY line_amt DESC NULLS LAST, product_id ASC) AS rn
    FROM order_lines WHERE del_flag = 'N' AND product_id IS NOT NULL) x WHERE rn = 1
)
SELECT o.order_id, o.cust_id, o.shop_id, o.order_amount,
       CAST(COALESCE(p.paid_amount, 0) AS DECIMAL(28,2)) AS paid_amount,
       CAST(COALESCE(p.refund_amount, 0) AS DECIMAL(28,2)) AS refund_amount,
       CAST(COALESCE(p.pay_count, 0) AS BIGINT) AS pay_count, p.last_pay_time,
       CAST(COALESCE(l.line_count, 0) AS BIGINT) AS line_count,
       CAST(COALESCE(l.shipped_lines, 0) AS BIGINT) AS shipped_lines,
       l.first_ship_time, l.last_ship_time,
       t.product_id AS top_product_id, pr.product_name AS top_product_name
FROM trade_orders o
LEFT JOIN p ON p.order_id = o.order_id
LEFT JOIN l ON l.order_id = o.order_id
LEFT JOIN t ON t.order_id = o.order_id
LEFT JOIN products pr ON pr.product_id = t.product_id
WHERE o.del_flag = 'N'
