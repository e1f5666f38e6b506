WITH o AS (SELECT (order_id // 2) % 10 = 3 AS tried,
                  amount_str IS NOT NULL AND NOT regexp_full_match(trim(amount_str), '[+-]?[0-9]+(\.[0-9]+)?') AS bad
           FROM trade_orders WHERE del_flag = 'N'),
n AS (SELECT COUNT(*) AS everything, COUNT(*) FILTER (tried) AS trial, COUNT(*) FILTER (bad) AS bad,
             COUNT(*) FILTER (bad AND tried) AS bad_trial FROM o)
SELECT 'plain' AS load, 'PASS' AS trial_status, trial AS trial_rows, 'PASS' AS load_status, everything AS target_rows FROM n
UNION ALL
SELECT 'strict', CASE WHEN bad_trial > 0 THEN 'FAIL' ELSE 'PASS' END, CASE WHEN bad_trial = 0 THEN trial END,
       CASE WHEN bad_trial > 0 THEN 'NONE' WHEN bad > 0 THEN 'FAIL' ELSE 'PASS' END, everything FROM n
UNION ALL
SELECT 'untried', 'NONE', NULL, CASE WHEN bad > 0 THEN 'FAIL' ELSE 'PASS' END, everything FROM n
