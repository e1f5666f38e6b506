WITH pairs AS (
  SELECT 'trade_orders.cust_id~members.user_id' AS pair,
         (SELECT COUNT(DISTINCT TRIM(cust_id)) FROM trade_orders) AS ld,
         (SELECT COUNT(DISTINCT TRIM(CAST(user_id AS VARCHAR))) FROM members) AS rd,
         (SELECT COUNT(*) FROM (SELECT DISTINCT TRIM(cust_id) v FROM trade_orders WHERE cust_id IS NOT NULL
                                INTERSECT SELECT DISTINCT TRIM(CAST(user_id AS VARCHAR)) FROM members WHERE user_id IS NOT NULL) i) AS c
  UNION ALL
  SELECT 'invoice_heads.contract_no~contract_metrics.contract_no',
         (SELECT COUNT(DISTINCT TRIM(contract_no)) FROM invoice_heads),
         (SELECT COUNT(DISTINCT TRIM(contract_no)) FROM contract_metrics),
         (SELECT COUNT(*) FROM (SELECT DISTINCT TRIM(contract_no) FROM invoice_heads WHERE contract_no IS NOT NULL
                                INTERSECT SELECT DISTINCT TRIM(contract_no) FROM contract_metrics WHERE contract_no IS NOT NULL) i)
)
SELECT pair, CAST(ld AS BIGINT) AS left_distinct, CAST(rd AS BIGINT) AS right_distinct, CAST(c AS BIGINT) AS common,
       CAST(CASE WHEN ld = 0 THEN NULL ELSE ROUND(CAST(c AS DECIMAL(20,0)) / ld, 4) END AS DECIMAL(10,4)) AS left_rate,
       CAST(CASE WHEN rd = 0 THEN NULL ELSE ROUND(CAST(c AS DECIMAL(20,0)) / rd, 4) END AS DECIMAL(10,4)) AS right_rate,
       CASE WHEN c = 0 THEN 'FAIL' WHEN ld > 0 AND ROUND(CAST(c AS DECIMAL(20,0)) / ld, 4) < 0.1 THEN 'WARN' ELSE 'PASS' END AS verdict
FROM pairs
