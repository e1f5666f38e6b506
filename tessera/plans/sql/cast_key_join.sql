WITH o AS (
  SELECT order_id, cust_id,
         CASE WHEN regexp_full_match(TRIM(cust_id), '[0-9]+') THEN TRY_CAST(TRIM(cust_id) AS BIGINT) END AS cust_key
  FROM trade_orders
)
SELECT o.order_id, o.cust_id, o.cust_key, m.user_id IS NOT NULL AS matched, m.user_name
FROM o LEFT JOIN members m ON m.user_id = o.cust_key
