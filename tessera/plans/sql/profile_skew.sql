WITH cells AS (
  SELECT 'contract_no' AS candidate, CAST(contract_no AS VARCHAR) AS value FROM contract_metrics
  UNION ALL SELECT 'pu_id', CAST(pu_id AS VARCHAR) FROM contract_metrics
  UNION ALL SELECT 'rpt_code', CAST(rpt_code AS VARCHAR) FROM contract_metrics
  UNION ALL SELECT 'metric_id', CAST(metric_id AS VARCHAR) FROM contract_metrics
), c AS (SELECT candidate, value, COUNT(*) AS n FROM cells GROUP BY candidate, value),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY candidate ORDER BY n DESC, value COLLATE "C" ASC NULLS FIRST) AS rn,
             COUNT(*) OVER (PARTITION BY candidate) AS dv, SUM(n) OVER (PARTITION BY candidate) AS total FROM c)
SELECT candidate, CAST(dv AS BIGINT) AS distinct_values,
       CAST(ROUND(CAST(n AS DECIMAL(20,0)) / total, 4) AS DECIMAL(10,4)) AS heaviest_share, value AS heaviest_value,
       CASE WHEN ROUND(CAST(n AS DECIMAL(20,0)) / total, 4) > 0.05 OR dv < 64 THEN 'skewed' ELSE 'ok' END AS verdict
FROM r WHERE rn = 1
