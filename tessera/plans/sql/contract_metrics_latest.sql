SELECT metric_id, contract_no, contract_id, contrcat_key, pu_id, currency_code, rpt_code, rpt_value_usd,
       rpt_value_rmb, period_id, del_flag, update_time, submissions
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY contrcat_key, pu_id, rpt_code, period_id
                               ORDER BY update_time DESC, metric_id DESC) AS rn,
         CAST(COUNT(*) OVER (PARTITION BY contrcat_key, pu_id, rpt_code, period_id) AS BIGINT) AS submissions
  FROM contract_metrics WHERE del_flag = 'N') x
WHERE rn = 1
