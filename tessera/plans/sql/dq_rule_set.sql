WITH r AS (
  SELECT 'cm_null_pu' AS rule, (SELECT COUNT(*) FROM contract_metrics WHERE pu_id IS NULL) AS v, 0 AS th, 'FAIL' AS lv
  UNION ALL SELECT 'cm_bad_flag', (SELECT COUNT(*) FROM contract_metrics WHERE del_flag IS NULL OR del_flag NOT IN ('Y', 'N')), 100, 'WARN'
  UNION ALL SELECT 'cm_orphan_contract', (SELECT COUNT(*) FROM contract_metrics m
                                          WHERE NOT EXISTS (SELECT 1 FROM contracts c WHERE c.contract_key = m.contrcat_key)), 0, 'WARN'
  UNION ALL SELECT 'im_dup_rows', (SELECT COUNT(*) FROM invoice_metrics) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM invoice_metrics) d), 0, 'FAIL'
  UNION ALL SELECT 'im_neg_usd', (SELECT COUNT(*) FROM invoice_metrics WHERE inv_inst_amt_usd < 0), 1000, 'WARN'
)
SELECT rule, CAST(v AS BIGINT) AS violations, CAST(th AS BIGINT) AS threshold,
       CASE WHEN v > th THEN lv ELSE 'PASS' END AS level FROM r
