SELECT 'trade_orders.del_flag' AS rule, CAST(COUNT(del_flag) AS BIGINT) AS checked,
       CAST(COUNT(*) FILTER (WHERE del_flag NOT IN ('Y', 'N')) AS BIGINT) AS violations FROM trade_orders
UNION ALL
SELECT 'trade_orders.order_status', COUNT(order_status),
       COUNT(*) FILTER (WHERE order_status NOT IN ('10', '20', '30', '40', '90')) FROM trade_orders
UNION ALL
SELECT 'order_lines.return_flag', COUNT(return_flag), COUNT(*) FILTER (WHERE return_flag NOT IN ('N', 'R', 'A')) FROM order_lines
UNION ALL
SELECT 'order_lines.qty', COUNT(qty), COUNT(*) FILTER (WHERE qty < 0 OR qty > 10000) FROM order_lines
UNION ALL
SELECT 'members.phone', COUNT(phone), COUNT(*) FILTER (WHERE NOT regexp_full_match(phone, '[0-9]{11}')) FROM members
UNION ALL
SELECT 'members.birth_date', COUNT(birth_date),
       COUNT(*) FILTER (WHERE birth_date < DATE '1900-01-02' OR birth_date > DATE '2025-01-01') FROM members
