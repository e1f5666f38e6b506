WITH o AS (SELECT * FROM trade_orders WHERE del_flag = 'N'),
l AS (SELECT o.shop_id, x.* FROM order_lines x JOIN o USING (order_id) WHERE x.del_flag = 'N'),
p AS (SELECT o.shop_id, x.pay_amount FROM payments x JOIN o USING (order_id)),
top AS (SELECT shop_id, product_id, ROW_NUMBER() OVER (PARTITION BY shop_id ORDER BY SUM(COALESCE(line_amt, 0)) DESC, product_id) AS n
        FROM l WHERE product_id IS NOT NULL GROUP BY shop_id, product_id),
s AS (SELECT shop_id, COUNT(*) AS order_count,
             COUNT(DISTINCT CASE WHEN regexp_full_match(trim(cust_id), '[0-9]+') THEN CAST(trim(cust_id) AS HUGEINT) END) AS buyer_count,
             SUM(COALESCE(order_amount, 0)) AS order_amount, MAX(create_time) AS last_order_time FROM o GROUP BY shop_id),
ps AS (SELECT shop_id, SUM(pay_amount) FILTER (pay_amount > 0) AS paid, -SUM(pay_amount) FILTER (pay_amount < 0) AS refunded
       FROM p GROUP BY shop_id),
ls AS (SELECT shop_id, COUNT(*) AS line_count, COUNT(*) FILTER (return_flag IN ('R', 'A')) AS returned_lines FROM l GROUP BY shop_id)
SELECT s.shop_id, s.order_count, s.buyer_count, CAST(s.order_amount AS DECIMAL(28,2)) AS order_amount, s.last_order_time,
       CAST(COALESCE(ps.paid, 0) AS DECIMAL(28,2)) AS paid_amount, CAST(COALESCE(ps.refunded, 0) AS DECIMAL(28,2)) AS refund_amount,
       COALESCE(ls.line_count, 0) AS line_count, COALESCE(ls.returned_lines, 0) AS returned_lines,
       CAST(COALESCE((returned_lines * 20000 + line_count) // (2 * line_count), 0) / 10000.0 AS DECIMAL(10,4)) AS return_rate,
       top.product_id AS top_product_id
FROM s LEFT JOIN ps USING (shop_id) LEFT JOIN ls USING (shop_id) LEFT JOIN top ON top.shop_id = s.shop_id AND top.n = 1
