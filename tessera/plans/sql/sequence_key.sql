SELECT order_id, create_time,
       CAST(1000000 + ROW_NUMBER() OVER (ORDER BY create_time, order_id) AS BIGINT) AS seq_no
FROM trade_orders
