WITH f AS (SELECT * FROM contract_metrics WHERE del_flag = 'N'),
x AS (
  SELECT 'contracts' AS dimension, COUNT(*) AS fr,
         COUNT(*) FILTER (WHERE contrcat_key IN (SELECT contract_key FROM contracts WHERE del_flag = 'N')) AS mr FROM f
  UNION ALL
  SELECT 'pu_versions', COUNT(*),
         COUNT(*) FILTER (WHERE pu_id IN (SELECT pu_id FROM pu_versions WHERE del_flag = 'N' AND scd_active_ind = 1)) FROM f
)
SELECT dimension, CAST(fr AS BIGINT) AS fact_rows, CAST(mr AS BIGINT) AS matched_rows,
       CAST(CASE WHEN fr = 0 THEN NULL ELSE ROUND(CAST(mr AS DECIMAL(20,0)) / fr, 4) END AS DECIMAL(10,4)) AS match_rate
FROM x
