WITH e AS (SELECT order_id, cust_id, order_amount, order_status FROM trade_orders),
p AS (SELECT order_id, SUM(COALESCE(pay_amount, 0)) AS paid FROM payments WHERE order_id IS NOT NULL GROUP BY order_id),
a AS (
  SELECT COALESCE(e.order_id, p.order_id) AS order_id, e.cust_id,
         CASE WHEN p.paid IS NOT NULL THEN p.paid ELSE e.order_amount END AS order_amount, e.order_status
  FROM e FULL OUTER JOIN p ON p.order_id = e.order_id
), j AS (
  SELECT COALESCE(e.order_id, a.order_id) AS order_id, e.order_id IS NOT NULL AS has_e, a.order_id IS NOT NULL AS has_a,
         concat_ws(',',
           CASE WHEN e.cust_id IS DISTINCT FROM a.cust_id THEN 'cust_id' END,
           CASE WHEN e.order_amount IS DISTINCT FROM a.order_amount THEN 'order_amount' END,
           CASE WHEN e.order_status IS DISTINCT FROM a.order_status THEN 'order_status' END) AS cols
  FROM e FULL OUTER JOIN a ON a.order_id = e.order_id
)
SELECT order_id,
       CASE WHEN NOT has_a THEN 'missing' WHEN NOT has_e THEN 'extra' ELSE 'differs' END AS status,
       CASE WHEN has_a AND has_e THEN cols ELSE '' END AS columns
FROM j WHERE NOT has_a OR NOT has_e OR cols <> ''
