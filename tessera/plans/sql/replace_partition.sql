SELECT metric_id, contract_no, contract_id, contrcat_key, pu_id, currency_code, rpt_code, rpt_value_usd, rpt_value_rmb,
       period_id, del_flag, update_time
FROM contract_metrics
WHERE del_flag = 'N' AND (period_id NOT IN (202406, 202407) OR (period_id = 202406 AND rpt_code = 'fbt_0001'))
