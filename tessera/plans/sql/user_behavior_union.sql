WITH a AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY action_id ORDER BY ingest_time) AS rn FROM user_actions) x
  WHERE rn = 1
)
SELECT 'order' AS source, order_id AS source_id,
       CASE WHEN regexp_full_match(TRIM(cust_id), '[0-9]+') THEN TRY_CAST(TRIM(cust_id) AS BIGINT) END AS user_id,
       'order' AS behavior_type, create_time AS behavior_time, CAST(order_amount AS DECIMAL(18,2)) AS amount
FROM trade_orders WHERE del_flag = 'N'
UNION ALL
SELECT 'action', action_id, user_id, LOWER(TRIM(action_type)), action_time, CAST(amount AS DECIMAL(18,2)) FROM a
UNION ALL
SELECT 'signup', user_id, user_id, 'signup', reg_time, CAST(NULL AS DECIMAL(18,2)) FROM members
