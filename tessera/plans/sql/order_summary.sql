SELECT o.order_id, o.cust_id,
       CAST(COALESCE(l.total, 0) AS DECIMAL(18,2)) AS total_amount,
       'N' AS del_flag, CAST(20250101000000 AS BIGINT) AS crt_cycle_id,
       CAST(20250101000000 AS BIGINT) AS last_upd_cycle_id,
       TIMESTAMP '2025-01-01 00:00:00' AS dw_last_update_date
FROM trade_orders o
LEFT JOIN (SELECT order_id, SUM(COALESCE(line_amt, 0)) AS total
           FROM order_lines WHERE del_flag = 'N' GROUP BY order_id) l ON l.order_id = o.order_id
WHERE o.del_flag = 'N'
