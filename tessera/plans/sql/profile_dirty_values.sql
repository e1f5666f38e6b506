WITH cells AS (
  SELECT 'amount_str' AS column_name, amount_str AS value,
         NOT regexp_full_match(amount_str, '[+-]?[0-9]+(\.[0-9]+)?') AS dirty FROM trade_orders
  UNION ALL SELECT 'biz_date_str', biz_date_str, NOT regexp_matches(biz_date_str, '^[0-9]{4}[-/]?[0-9]{2}[-/]?[0-9]{2}') FROM trade_orders
  UNION ALL SELECT 'cust_id', cust_id, NOT regexp_full_match(cust_id, '[+-]?[0-9]+(\.[0-9]+)?') FROM trade_orders
), d AS (SELECT column_name, value FROM cells WHERE value IS NOT NULL AND dirty),
s AS (
  SELECT column_name, string_agg(value, ' | ' ORDER BY value COLLATE "C") AS samples FROM (
    SELECT column_name, value, ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY value COLLATE "C") AS rn
    FROM (SELECT DISTINCT column_name, value FROM d) x) y
  WHERE rn <= 3 GROUP BY column_name
)
SELECT d.column_name, CAST(COUNT(*) AS BIGINT) AS dirty_count, MAX(s.samples) AS samples
FROM d JOIN s ON s.column_name = d.column_name GROUP BY d.column_name
