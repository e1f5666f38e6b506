WITH cells AS (
  SELECT 'trade_orders.order_status' AS source, order_status AS value, '[+-]?[0-9]+(\.[0-9]+)?' AS pattern FROM trade_orders
  UNION ALL SELECT 'trade_orders.amount_str', amount_str, '[+-]?[0-9]+(\.[0-9]+)?' FROM trade_orders
  UNION ALL SELECT 'trade_orders.biz_date_str', biz_date_str, '(?s)[0-9]{4}[-/]?[0-9]{2}[-/]?[0-9]{2}.*' FROM trade_orders
  UNION ALL SELECT 'members.gender_code', gender_code, '[+-]?[0-9]+(\.[0-9]+)?' FROM members
  UNION ALL SELECT 'members.phone', phone, '[+-]?[0-9]+(\.[0-9]+)?' FROM members
), dirty AS (SELECT source, value FROM cells WHERE value IS NOT NULL AND NOT regexp_full_match(value, pattern)),
picked AS (
  SELECT source, value FROM dirty
  UNION ALL SELECT 'trade_orders.cust_id~members.user_id', cust_id FROM trade_orders WHERE cust_id IS NOT NULL
), samples AS (
  SELECT source, string_agg(value, ' | ' ORDER BY value COLLATE "C") AS samples FROM (
    SELECT source, value, ROW_NUMBER() OVER (PARTITION BY source ORDER BY value COLLATE "C") AS rn
    FROM (SELECT DISTINCT source, value FROM picked) x) y
  WHERE rn <= 3 GROUP BY source
)
SELECT CASE WHEN s.source LIKE '%~%' THEN 'join_key' ELSE 'field' END AS kind, s.source, d.dirty_count, s.samples
FROM samples s LEFT JOIN (SELECT source, COUNT(*) AS dirty_count FROM dirty GROUP BY source) d ON d.source = s.source
