WITH t AS (
  SELECT order_id, amount_str, biz_date_str, TRIM(amount_str) AS a, TRIM(biz_date_str) AS d FROM trade_orders
), c AS (
  SELECT order_id, amount_str, biz_date_str,
         CASE WHEN regexp_full_match(a, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(a AS DECIMAL(18,2)) END AS amount,
         CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_STRPTIME(d, '%Y-%m-%d')
              WHEN regexp_full_match(d, '[0-9]{8}') THEN TRY_STRPTIME(d, '%Y%m%d')
              WHEN regexp_full_match(d, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN TRY_STRPTIME(d, '%Y/%m/%d') END::DATE AS biz_date
  FROM t
)
SELECT order_id, amount, biz_date,
       amount_str IS NOT NULL AND amount IS NULL AS amount_bad,
       biz_date_str IS NOT NULL AND biz_date IS NULL AS date_bad
FROM c
