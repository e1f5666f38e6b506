WITH a AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY action_id ORDER BY ingest_time) AS rn FROM user_actions) x
  WHERE rn = 1
), g AS (
  SELECT user_id, action_time, action_type,
         CASE WHEN LAG(action_time) OVER (PARTITION BY user_id ORDER BY action_time) IS NULL
                OR action_time > LAG(action_time) OVER (PARTITION BY user_id ORDER BY action_time) + INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS new_s
  FROM a
), s AS (
  SELECT *, SUM(new_s) OVER (PARTITION BY user_id ORDER BY action_time ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT user_id, MIN(action_time) AS session_start, MAX(action_time) + INTERVAL 30 MINUTE AS session_end,
       CAST(COUNT(*) AS BIGINT) AS actions,
       CAST(SUM(CASE WHEN LOWER(TRIM(action_type)) = 'order' THEN 1 ELSE 0 END) AS BIGINT) AS orders
FROM s GROUP BY user_id, sid
