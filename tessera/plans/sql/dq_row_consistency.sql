SELECT l.order_id, l.line_id, l.ship_time, o.create_time
FROM order_lines l JOIN trade_orders o ON o.order_id = l.order_id
WHERE l.ship_time < o.create_time
