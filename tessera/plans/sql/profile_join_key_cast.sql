WITH l AS (
  SELECT cust_id, CASE WHEN regexp_full_match(cust_id, '[+-]?[0-9]+') THEN TRY_CAST(cust_id AS BIGINT) END AS k
  FROM trade_orders WHERE cust_id IS NOT NULL
), s AS (
  SELECT COUNT(*) AS total, COUNT(k) AS castable,
         COUNT(*) FILTER (WHERE k IN (SELECT user_id FROM members)) AS matched FROM l
), b AS (
  SELECT COALESCE(string_agg(cust_id, ' | ' ORDER BY cust_id COLLATE "C"), '') AS bad_samples FROM (
    SELECT DISTINCT cust_id FROM l WHERE k IS NULL ORDER BY cust_id COLLATE "C" LIMIT 5) x
)
SELECT CAST(total AS BIGINT) AS total, CAST(castable AS BIGINT) AS castable, CAST(matched AS BIGINT) AS matched,
       CAST(CASE WHEN total = 0 THEN NULL ELSE ROUND(CAST(castable AS DECIMAL(20,0)) / total, 4) END AS DECIMAL(10,4)) AS castable_rate,
       CAST(CASE WHEN total = 0 THEN NULL ELSE ROUND(CAST(matched AS DECIMAL(20,0)) / total, 4) END AS DECIMAL(10,4)) AS match_rate,
       bad_samples
FROM s, b
