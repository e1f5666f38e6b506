SELECT 1 AS run_no, 'contract_pu_analysis' AS rule, CAST(20250101000000 AS BIGINT) AS cycle_id, 'overwrite' AS mode,
       CAST((SELECT COUNT(*) FROM contract_metrics WHERE del_flag = 'N') AS BIGINT) AS rows_in,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT contract_no, contract_id, contrcat_key, pu_id, currency_code
                                   FROM contract_metrics WHERE del_flag = 'N') d) AS BIGINT) AS rows_out, 'ok' AS status
UNION ALL
SELECT 2, 'order_summary', 20250101000000, 'overwrite', (SELECT COUNT(*) FROM trade_orders WHERE del_flag = 'N'),
       (SELECT COUNT(*) FROM trade_orders WHERE del_flag = 'N'), 'ok'
UNION ALL
SELECT 3, 'contract_metrics_incremental', 1001, 'overwrite',
       (SELECT COUNT(*) FROM contract_metrics WHERE update_time < TIMESTAMP '2024-07-01'),
       (SELECT COUNT(*) FROM contract_metrics WHERE update_time < TIMESTAMP '2024-07-01'), 'ok'
UNION ALL
SELECT 4, 'contract_metrics_incremental', 1002, 'upsert',
       (SELECT COUNT(*) FROM contract_metrics WHERE update_time >= TIMESTAMP '2024-06-30' AND update_time < TIMESTAMP '2024-10-01'),
       (SELECT COUNT(*) FROM contract_metrics WHERE update_time < TIMESTAMP '2024-10-01'), 'ok'
UNION ALL
SELECT 5, 'contract_metrics_incremental', 1003, 'upsert',
       (SELECT COUNT(*) FROM contract_metrics WHERE update_time >= TIMESTAMP '2024-09-30' AND update_time < TIMESTAMP '2025-01-01'),
       (SELECT COUNT(*) FROM contract_metrics WHERE update_time < TIMESTAMP '2025-01-01'), 'ok'
