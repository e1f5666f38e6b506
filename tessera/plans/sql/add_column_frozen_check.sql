SELECT o.order_id, o.cust_id,
       CAST(COALESCE((SELECT SUM(COALESCE(l.line_amt, 0)) FROM order_lines l
                      WHERE l.order_id = o.order_id AND l.del_flag = 'N'), 0) AS DECIMAL(18,2)) AS total_amount,
       CASE WHEN o.create_time >= TIMESTAMP '2024-07-01' THEN o.campaign_code END AS campaign_code
FROM trade_orders o WHERE o.del_flag = 'N'
