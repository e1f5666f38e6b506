SELECT inv_id, contract_no, inv_inst_amt_usd AS amount_usd, 'metrics' AS source
FROM invoice_metrics WHERE del_flag = 'N'
UNION ALL
SELECT h.inv_id, h.contract_no, CAST(NULL AS DECIMAL(38,10)), 'heads'
FROM invoice_heads h
WHERE NOT EXISTS (SELECT 1 FROM invoice_metrics m WHERE m.del_flag = 'N' AND m.inv_id = h.inv_id)
