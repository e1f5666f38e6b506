WITH c AS (
  SELECT 0 AS pos, 'order_id' AS column_name, COUNT(*) FILTER (WHERE order_id IS NULL) AS nr, COUNT(DISTINCT order_id) AS dv FROM trade_orders
  UNION ALL SELECT 1 AS pos, 'order_no' AS column_name, COUNT(*) FILTER (WHERE order_no IS NULL) AS nr, COUNT(DISTINCT order_no) AS dv FROM trade_orders
  UNION ALL SELECT 2 AS pos, 'cust_id' AS column_name, COUNT(*) FILTER (WHERE cust_id IS NULL) AS nr, COUNT(DISTINCT cust_id) AS dv FROM trade_orders
  UNION ALL SELECT 3 AS pos, 'shop_id' AS column_name, COUNT(*) FILTER (WHERE shop_id IS NULL) AS nr, COUNT(DISTINCT shop_id) AS dv FROM trade_orders
  UNION ALL SELECT 4 AS pos, 'campaign_code' AS column_name, COUNT(*) FILTER (WHERE campaign_code IS NULL) AS nr, COUNT(DISTINCT campaign_code) AS dv FROM trade_orders
  UNION ALL SELECT 5 AS pos, 'order_amount' AS column_name, COUNT(*) FILTER (WHERE order_amount IS NULL) AS nr, COUNT(DISTINCT order_amount) AS dv FROM trade_orders
  UNION ALL SELECT 6 AS pos, 'order_status' AS column_name, COUNT(*) FILTER (WHERE order_status IS NULL) AS nr, COUNT(DISTINCT order_status) AS dv FROM trade_orders
  UNION ALL SELECT 7 AS pos, 'pay_status' AS column_name, COUNT(*) FILTER (WHERE pay_status IS NULL) AS nr, COUNT(DISTINCT pay_status) AS dv FROM trade_orders
  UNION ALL SELECT 8 AS pos, 'amount_str' AS column_name, COUNT(*) FILTER (WHERE amount_str IS NULL) AS nr, COUNT(DISTINCT amount_str) AS dv FROM trade_orders
  UNION ALL SELECT 9 AS pos, 'biz_date_str' AS column_name, COUNT(*) FILTER (WHERE biz_date_str IS NULL) AS nr, COUNT(DISTINCT biz_date_str) AS dv FROM trade_orders
  UNION ALL SELECT 10 AS pos, 'create_time' AS column_name, COUNT(*) FILTER (WHERE create_time IS NULL) AS nr, COUNT(DISTINCT create_time) AS dv FROM trade_orders
  UNION ALL SELECT 11 AS pos, 'update_time' AS column_name, COUNT(*) FILTER (WHERE update_time IS NULL) AS nr, COUNT(DISTINCT update_time) AS dv FROM trade_orders
  UNION ALL SELECT 12 AS pos, 'del_flag' AS column_name, COUNT(*) FILTER (WHERE del_flag IS NULL) AS nr, COUNT(DISTINCT del_flag) AS dv FROM trade_orders
), t AS (SELECT COUNT(*) AS n FROM trade_orders)
SELECT column_name, CAST(t.n AS BIGINT) AS total_rows,
       CASE WHEN t.n < 100000 THEN 'small' WHEN t.n < 10000000 THEN 'medium' ELSE 'large' END AS size_band,
       CAST(nr AS BIGINT) AS null_rows,
       CAST(CASE WHEN t.n = 0 THEN NULL ELSE ROUND(CAST(nr AS DECIMAL(20,0)) / t.n, 4) END AS DECIMAL(10,4)) AS null_rate,
       CAST(dv AS BIGINT) AS distinct_values
FROM c, t
