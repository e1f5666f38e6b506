SELECT * FROM (
  SELECT 'last' AS nulls,
         CAST(ROW_NUMBER() OVER (ORDER BY order_amount DESC NULLS LAST, order_id) AS INTEGER) AS position,
         order_id, order_amount FROM trade_orders) a WHERE position <= 100
UNION ALL
SELECT * FROM (
  SELECT 'first' AS nulls,
         CAST(ROW_NUMBER() OVER (ORDER BY order_amount DESC NULLS FIRST, order_id) AS INTEGER) AS position,
         order_id, order_amount FROM trade_orders) b WHERE position <= 100
