SELECT l.order_id, l.line_id, l.product_id, o.del_flag AS header_flag, l.del_flag AS line_flag,
       CASE WHEN o.del_flag = 'N' AND l.del_flag = 'N' THEN 'N' ELSE 'Y' END AS del_flag
FROM order_lines l JOIN trade_orders o ON o.order_id = l.order_id
