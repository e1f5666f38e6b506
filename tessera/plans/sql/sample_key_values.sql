WITH v AS (
  SELECT DISTINCT column_name, value FROM (
    SELECT 'cust_id' AS column_name, CAST(cust_id AS VARCHAR) AS value FROM trade_orders
    UNION ALL SELECT 'order_status', CAST(order_status AS VARCHAR) FROM trade_orders
    UNION ALL SELECT 'campaign_code', CAST(campaign_code AS VARCHAR) FROM trade_orders
    UNION ALL SELECT 'biz_date_str', CAST(biz_date_str AS VARCHAR) FROM trade_orders) u
  WHERE value IS NOT NULL
)
SELECT column_name, position, value FROM (
  SELECT column_name, value,
         CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY value COLLATE "C") AS INTEGER) AS position
  FROM v) x
WHERE position <= 5
