WITH r AS (
  SELECT *, concat_ws(',',
    CASE WHEN pu_id IS NULL THEN 'pu_id' END,
    CASE WHEN currency_code IS NULL OR currency_code NOT IN ('USD', 'CNY', 'EUR', 'GBP', 'JPY') THEN 'currency_code' END,
    CASE WHEN rpt_code IS NULL OR NOT regexp_full_match(rpt_code, 'fbt_[0-9]{4}') THEN 'rpt_code' END,
    CASE WHEN del_flag IS NULL OR del_flag NOT IN ('Y', 'N') THEN 'del_flag' END,
    CASE WHEN rpt_value_usd IS NULL AND rpt_value_rmb IS NULL THEN 'amounts' END) AS reasons
  FROM contract_metrics
)
SELECT metric_id, contract_no, contract_id, contrcat_key, pu_id, currency_code, rpt_code, rpt_value_usd, rpt_value_rmb,
       period_id, del_flag, update_time, CASE WHEN reasons = '' THEN 'loaded' ELSE 'quarantined' END AS status, reasons
FROM r
