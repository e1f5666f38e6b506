WITH a AS (
  SELECT user_id, LOWER(TRIM(action_type)) AS t FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY action_id ORDER BY ingest_time) AS rn FROM user_actions) x WHERE rn = 1
), c AS (SELECT user_id, t, COUNT(*) AS n FROM a GROUP BY user_id, t)
SELECT user_id, t AS favourite_type, CAST(n AS BIGINT) AS actions FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY n DESC, t COLLATE "C") AS rn FROM c) y WHERE rn = 1
