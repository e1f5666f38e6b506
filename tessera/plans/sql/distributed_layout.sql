SELECT l.order_id, l.line_id, l.product_id, l.line_amt, o.order_status, o.shop_id
FROM order_lines l JOIN trade_orders o ON o.order_id = l.order_id
