SELECT order_id, cust_id, order_amount, order_status, update_time,
       CAST(CASE WHEN update_time < TIMESTAMP '2024-12-31' THEN 2001 ELSE 2002 END AS BIGINT) AS crt_cycle_id,
       CAST(CASE WHEN update_time < TIMESTAMP '2024-12-30' THEN 2001 ELSE 2002 END AS BIGINT) AS last_upd_cycle_id
FROM trade_orders WHERE del_flag = 'N' AND update_time < TIMESTAMP '2025-01-01'
