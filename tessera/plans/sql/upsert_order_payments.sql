WITH p AS (
  SELECT order_id, pay_amount, update_time AS merge_time FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY pay_time DESC, pay_id DESC) AS rn
    FROM payments WHERE order_id IS NOT NULL) x WHERE rn = 1
)
SELECT o.order_id, o.cust_id,
       CASE WHEN p.order_id IS NOT NULL THEN p.pay_amount END AS pay_amount,
       CASE WHEN p.order_id IS NOT NULL THEN p.merge_time END AS merge_time
FROM trade_orders o LEFT JOIN p ON p.order_id = o.order_id
UNION ALL
SELECT p.order_id, CAST(NULL AS VARCHAR), p.pay_amount, p.merge_time FROM p
WHERE p.order_id NOT IN (SELECT order_id FROM trade_orders)
