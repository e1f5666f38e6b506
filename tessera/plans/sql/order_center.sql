WITH o AS (
  SELECT t.order_id, t.shop_id, t.order_amount, t.create_time, TRY_CAST(TRIM(t.cust_id) AS BIGINT) AS user_id
  FROM trade_orders t
  WHERE t.del_flag = 'N' AND regexp_full_match(TRIM(t.cust_id), '[0-9]+')
), om AS (
  SELECT o.* FROM o WHERE o.user_id IN (SELECT user_id FROM members)
), agg AS (
  SELECT user_id, COUNT(*) AS order_count, CAST(SUM(COALESCE(order_amount, 0)) AS DECIMAL(28,2)) AS total_amount,
         MIN(create_time) AS first_order_time, MAX(create_time) AS last_order_time
  FROM om GROUP BY user_id
), fav AS (
  SELECT user_id, shop_id AS fav_shop_id FROM (
    SELECT user_id, shop_id, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY COUNT(*) DESC, shop_id) AS rn
    FROM om GROUP BY user_id, shop_id) x WHERE rn = 1
), b AS (
  SELECT a.*, f.fav_shop_id, CAST(DATE '2025-01-01' - CAST(a.last_order_time AS DATE) AS INTEGER) AS recency_days
  FROM agg a JOIN fav f ON f.user_id = a.user_id
), n AS (SELECT COUNT(*) AS n FROM b)
SELECT b.user_id, CAST(b.order_count AS BIGINT) AS order_count, b.total_amount, b.first_order_time,
       b.last_order_time, b.fav_shop_id, b.recency_days,
       CAST(5 - FLOOR(5 * (ROW_NUMBER() OVER (ORDER BY b.recency_days ASC, b.user_id ASC) - 1) / n.n) AS INTEGER) AS r_score,
       CAST(5 - FLOOR(5 * (ROW_NUMBER() OVER (ORDER BY b.order_count DESC, b.user_id ASC) - 1) / n.n) AS INTEGER) AS f_score,
       CAST(5 - FLOOR(5 * (ROW_NUMBER() OVER (ORDER BY b.total_amount DESC, b.user_id ASC) - 1) / n.n) AS INTEGER) AS m_score
FROM b, n
