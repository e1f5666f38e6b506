WITH s1 AS (SELECT * FROM contract_metrics),
s2 AS (SELECT * FROM s1 WHERE del_flag = 'N'),
s3 AS (SELECT * FROM s2 WHERE rpt_code IN ('fbt_0001', 'fbt_0002')),
s4 AS (SELECT s3.* FROM s3 JOIN contracts c ON c.contract_key = s3.contrcat_key AND c.del_flag = 'N'),
s5 AS (SELECT s4.* FROM s4 JOIN pu_versions v ON v.pu_id = s4.pu_id AND v.del_flag = 'N' AND v.scd_active_ind = 1
                                             AND v.scd_active_end_date >= DATE '2025-01-01'),
s6 AS (SELECT s5.* FROM s5 JOIN contracts c ON c.contract_key = s5.contract_id),
n AS (
  SELECT 1 AS step, 'scan' AS name, (SELECT COUNT(*) FROM s1) AS rows
  UNION ALL SELECT 2, 'live', (SELECT COUNT(*) FROM s2)
  UNION ALL SELECT 3, 'code', (SELECT COUNT(*) FROM s3)
  UNION ALL SELECT 4, 'contract', (SELECT COUNT(*) FROM s4)
  UNION ALL SELECT 5, 'pu', (SELECT COUNT(*) FROM s5)
  UNION ALL SELECT 6, 'wrong_key', (SELECT COUNT(*) FROM s6)
)
SELECT CAST(step AS INTEGER) AS step, name, CAST(rows AS BIGINT) AS rows,
       CAST(COALESCE(LAG(rows) OVER (ORDER BY step), rows) - rows AS BIGINT) AS dropped
FROM n
