WITH a AS (
  SELECT contract_id, CAST(SUM(COALESCE(inv_inst_amt_usd, 0)) AS DECIMAL(38,10)) AS amt
  FROM invoice_metrics WHERE del_flag = 'N' AND update_time >= TIMESTAMP '2023-01-01' AND update_time < TIMESTAMP '2024-01-01'
  GROUP BY contract_id
), b AS (
  SELECT contract_id, CAST(SUM(COALESCE(inv_inst_amt_usd, 0)) AS DECIMAL(38,10)) AS amt
  FROM invoice_metrics WHERE del_flag = 'N' AND update_time >= TIMESTAMP '2024-01-01' AND update_time < TIMESTAMP '2025-01-01'
  GROUP BY contract_id
), ta AS (SELECT * FROM a ORDER BY amt DESC, contract_id LIMIT 3),
tb AS (SELECT * FROM b ORDER BY amt DESC, contract_id LIMIT 3)
SELECT 'full' AS join_type, COALESCE(a.contract_id, b.contract_id) AS contract_id, CAST(NULL AS BIGINT) AS contract_id_2,
       a.amt AS amt_2023, b.amt AS amt_2024
FROM a FULL OUTER JOIN b ON a.contract_id = b.contract_id
UNION ALL
SELECT 'right', b.contract_id, NULL, a.amt, b.amt FROM a RIGHT JOIN b ON a.contract_id = b.contract_id
UNION ALL
SELECT 'cross', ta.contract_id, tb.contract_id, ta.amt, tb.amt FROM ta CROSS JOIN tb
