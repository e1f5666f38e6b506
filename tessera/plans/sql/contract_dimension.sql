WITH rows AS (
  SELECT contract_id, contract_no, company, 'contracts' AS source, 1 AS place, update_time, contract_key AS tie
  FROM contracts WHERE del_flag = 'N'
  UNION ALL
  SELECT contract_id, contract_no, company, 'invoice_heads', 2, update_time, inv_id FROM invoice_heads WHERE del_flag = 'N'
  UNION ALL
  SELECT contract_id, contract_no, NULL, 'contract_metrics', 3, update_time, metric_id FROM contract_metrics WHERE del_flag = 'N')
SELECT contract_id, trim(contract_no) AS contract_no, trim(company) AS company, source, update_time
FROM (SELECT *, row_number() OVER (PARTITION BY contract_id ORDER BY place, update_time DESC, tie DESC) AS pick FROM rows)
WHERE pick = 1 AND contract_id IS NOT NULL
