SELECT metric_id, contract_no, contract_id, contrcat_key, pu_id, currency_code, rpt_code, rpt_value_usd, rpt_value_rmb,
       period_id, del_flag, update_time,
       CAST(CASE WHEN update_time < TIMESTAMP '2024-07-01' THEN 1001
                 WHEN update_time < TIMESTAMP '2024-10-01' THEN 1002 ELSE 1003 END AS BIGINT) AS crt_cycle_id,
       CAST(CASE WHEN update_time < TIMESTAMP '2024-06-30' THEN 1001
                 WHEN update_time < TIMESTAMP '2024-09-30' THEN 1002 ELSE 1003 END AS BIGINT) AS last_upd_cycle_id
FROM contract_metrics WHERE update_time < TIMESTAMP '2025-01-01'
