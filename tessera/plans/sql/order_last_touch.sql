WITH a AS (
  SELECT user_id, action_time, action_id, lower(trim(action_type)) AS kind, product_id
  FROM (SELECT *, row_number() OVER (PARTITION BY action_id ORDER BY ingest_time) AS copy FROM user_actions)
  WHERE copy = 1 AND lower(trim(action_type)) <> 'order'),
o AS (
  SELECT order_id, create_time, ltrim(trim(cust_id), '0') AS digits FROM trade_orders
  WHERE del_flag = 'N' AND create_time >= TIMESTAMP '2024-10-08' AND create_time < TIMESTAMP '2025-01-01'),
t AS (
  SELECT o.order_id, count(a.action_id) AS touches,
         max(CASE WHEN a.action_id IS NOT NULL
             THEN {'at': a.action_time, 'id': a.action_id, 'kind': a.kind, 'product': a.product_id} END) AS l
  FROM o LEFT JOIN a ON CAST(a.user_id AS VARCHAR) = o.digits
    AND a.action_time >= o.create_time - INTERVAL 7 DAY AND a.action_time < o.create_time
  GROUP BY o.order_id)
SELECT order_id, touches, l.id AS last_action_id, l.kind AS last_action_type, l.at AS last_action_time,
       l.product AS last_product_id
FROM t
