SELECT o.order_id,
       CAST(COALESCE((SELECT SUM(COALESCE(line_amt, 0)) FROM order_lines l
                      WHERE l.order_id = o.order_id AND l.del_flag = 'N' AND l.update_time < TIMESTAMP '2025-01-01'), 0)
            AS DECIMAL(28,2)) AS line_amount,
       CAST(COALESCE((SELECT SUM(COALESCE(pay_amount, 0)) FROM payments p
                      WHERE p.order_id = o.order_id AND p.update_time < TIMESTAMP '2025-01-01'), 0)
            AS DECIMAL(28,2)) AS paid_amount
FROM trade_orders o WHERE o.update_time < TIMESTAMP '2025-01-01'
