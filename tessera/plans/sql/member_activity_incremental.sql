WITH a AS (
  SELECT user_id, action_time FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY action_id ORDER BY ingest_time) AS rn FROM user_actions
    WHERE ingest_time < TIMESTAMP '2025-01-01') x
  WHERE rn = 1
), t AS (
  SELECT user_id, COUNT(*) AS active_score, COUNT(DISTINCT CAST(action_time AS DATE)) AS active_days,
         MAX(action_time) AS last_action_time FROM a GROUP BY user_id
)
SELECT t.user_id, m.user_name, t.active_score, t.active_days, t.last_action_time
FROM t LEFT JOIN members m ON m.user_id = t.user_id
