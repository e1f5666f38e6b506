WITH r AS (
  SELECT order_id, COUNT(*) AS returned_lines, SUM(COALESCE(line_amt, 0)) AS returned_amount
  FROM order_lines WHERE del_flag = 'N' AND return_flag IN ('R', 'A') GROUP BY order_id
), p AS (
  SELECT order_id,
         COALESCE(SUM(CASE WHEN pay_amount > 0 THEN pay_amount END), 0) AS paid_amount,
         COALESCE(-SUM(CASE WHEN pay_amount < 0 THEN pay_amount END), 0) AS refund_amount,
         MAX(CASE WHEN pay_amount < 0 THEN pay_time END) AS last_refund_time
  FROM payments WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT r.order_id, CAST(r.returned_lines AS BIGINT) AS returned_lines,
       CAST(r.returned_amount AS DECIMAL(28,2)) AS returned_amount,
       CAST(COALESCE(p.paid_amount, 0) AS DECIMAL(28,2)) AS paid_amount,
       CAST(COALESCE(p.refund_amount, 0) AS DECIMAL(28,2)) AS refund_amount,
       p.last_refund_time,
       CAST(CASE WHEN COALESCE(p.paid_amount, 0) = 0 THEN NULL
                 ELSE ROUND(CAST(COALESCE(p.refund_amount, 0) AS DECIMAL(38,10)) / p.paid_amount, 4) END
            AS DECIMAL(18,4)) AS refund_ratio
FROM r LEFT JOIN p ON p.order_id = r.order_id
WHERE r.order_id IN (SELECT order_id FROM trade_orders)
