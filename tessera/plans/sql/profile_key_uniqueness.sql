SELECT candidate, total_rows, distinct_keys, total_rows - distinct_keys AS duplicate_rows,
       CASE WHEN total_rows = distinct_keys THEN 'unique' ELSE 'not_unique' END AS verdict
FROM (
SELECT 'contract_metrics(contrcat_key,pu_id,rpt_code,period_id)' AS candidate, CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT contrcat_key, pu_id, rpt_code, period_id FROM contract_metrics WHERE del_flag = 'N') d) AS BIGINT) AS distinct_keys
FROM contract_metrics WHERE del_flag = 'N'
UNION ALL
SELECT 'order_lines(order_id,line_id)', COUNT(*),
       (SELECT COUNT(*) FROM (SELECT DISTINCT order_id, line_id FROM order_lines WHERE del_flag = 'N') d)
FROM order_lines WHERE del_flag = 'N'
UNION ALL
SELECT 'pu_versions(pu_id)', COUNT(*),
       (SELECT COUNT(*) FROM (SELECT DISTINCT pu_id FROM pu_versions WHERE del_flag = 'N' AND scd_active_ind = 1) d)
FROM pu_versions WHERE del_flag = 'N' AND scd_active_ind = 1
UNION ALL
SELECT 'pu_versions(pu_key)', COUNT(*), (SELECT COUNT(*) FROM (SELECT DISTINCT pu_key FROM pu_versions) d) FROM pu_versions
) u
