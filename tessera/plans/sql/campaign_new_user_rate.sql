WITH o AS (
  SELECT order_id, create_time, campaign_code, TRIM(cust_id) AS member
  FROM trade_orders WHERE del_flag = 'N' AND cust_id IS NOT NULL
), f AS (
  SELECT member, campaign_code FROM (
    SELECT member, campaign_code,
           ROW_NUMBER() OVER (PARTITION BY member ORDER BY create_time, order_id) AS rn FROM o) x
  WHERE rn = 1
), c AS (
  SELECT campaign_code, COUNT(*) AS order_count FROM o WHERE campaign_code IS NOT NULL GROUP BY campaign_code
), n AS (
  SELECT campaign_code, COUNT(DISTINCT member) AS new_users FROM f WHERE campaign_code IS NOT NULL GROUP BY campaign_code
)
SELECT c.campaign_code, CAST(c.order_count AS BIGINT) AS order_count,
       CAST(COALESCE(n.new_users, 0) AS BIGINT) AS new_users,
       CAST(CASE WHEN c.order_count = 0 THEN 0
                 ELSE ROUND(CAST(COALESCE(n.new_users, 0) AS DECIMAL(20,0)) * 100 / c.order_count, 2) END
            AS DECIMAL(18,2)) AS new_user_rate
FROM c LEFT JOIN n ON n.campaign_code = c.campaign_code
