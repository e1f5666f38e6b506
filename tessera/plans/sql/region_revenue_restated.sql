WITH r AS (
  SELECT row_number() OVER () AS id, period_id, pu_id, coalesce(rpt_value_usd, 0) AS amount,
         last_day(TRY_CAST(CAST(period_id // 100 AS VARCHAR) || '-' || CAST(period_id % 100 AS VARCHAR) || '-1' AS DATE)) AS month_end
  FROM contract_metrics WHERE del_flag = 'N' AND rpt_code = 'fbt_0002'),
d AS (SELECT id, period_id, pu_id, amount, month_end AS day, true AS past FROM r
      UNION ALL SELECT id, period_id, pu_id, amount, DATE '2025-01-01', false FROM r),
v AS (
  SELECT d.*, p.region_code,
         row_number() OVER (PARTITION BY d.id, d.past ORDER BY p.scd_active_begin_date DESC NULLS LAST, p.pu_key DESC) AS pick
  FROM d LEFT JOIN pu_versions p ON p.pu_id = d.pu_id AND p.del_flag = 'N'
    AND p.scd_active_begin_date <= d.day AND p.scd_active_end_date >= d.day)
SELECT period_id, region_code, CAST(sum(CASE WHEN past THEN amount ELSE 0 END) AS DECIMAL(38,10)) AS amount_then,
       CAST(sum(CASE WHEN past THEN 0 ELSE amount END) AS DECIMAL(38,10)) AS amount_now
FROM v WHERE pick = 1 GROUP BY period_id, region_code
