SELECT shop_id, CAST(SUM(COALESCE(order_amount, 0)) AS DECIMAL(28,2)) AS total_amount,
       CAST(COUNT(*) AS BIGINT) AS order_count,
       CASE WHEN SUM(COALESCE(order_amount, 0)) >= 1000000.00 THEN 'platinum'
            WHEN SUM(COALESCE(order_amount, 0)) >= 100000.00 THEN 'gold'
            WHEN SUM(COALESCE(order_amount, 0)) >= 10000.00 THEN 'silver'
            ELSE 'bronze' END AS tier
FROM trade_orders WHERE del_flag = 'N' GROUP BY shop_id
