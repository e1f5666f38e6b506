WITH live AS (SELECT *, coalesce(update_time >= TIMESTAMP '2024-07-01', false) AS late
              FROM contract_metrics WHERE del_flag = 'N'),
kept AS (SELECT *, coalesce(period_id <= 202407, false) AND NOT (period_id = 202406 AND rpt_code IS DISTINCT FROM 'fbt_0001')
                   AND NOT (period_id = 202405 AND currency_code IS DISTINCT FROM 'USD') AS loaded FROM live),
n AS (SELECT count(*) FILTER (period_id <= 202406) AS r1,
             count(*) FILTER (period_id <= 202407) AS r2,
             count(*) FILTER (period_id <= 202407 AND (period_id <> 202406 OR rpt_code = 'fbt_0001')) AS r3,
             count(*) FILTER (loaded) AS r4,
             count(*) FILTER (loaded OR late) AS r5,
             count(*) FILTER (period_id = 202407) AS july, count(*) AS everything FROM kept)
SELECT CAST(rule_no AS INT) AS rule_no, mode,
       CASE WHEN july > 0 AND rule_no = 7 THEN 'FAIL' WHEN july > 0 AND rule_no = 8 THEN 'SKIP'
            WHEN size = 0 THEN 'WARN' ELSE 'PASS' END AS status,
       CAST(CASE WHEN rule_no = 7 THEN july WHEN rule_no = 8 AND july > 0 THEN NULL ELSE 0 END AS BIGINT) AS duplicate_keys,
       CAST(CASE WHEN rule_no = 8 AND july > 0 THEN NULL ELSE 0 END AS BIGINT) AS null_audit,
       CAST(size AS BIGINT) AS target_rows
FROM n, LATERAL (VALUES (1, 'truncate_table', r1), (2, 'no_delete', r2), (3, 'truncate_partition', r3),
                        (4, 'delete', r4), (5, 'merge_into', r5), (6, 'update', r5), (7, 'no_delete', r5),
                        (8, 'truncate_table', CASE WHEN july > 0 THEN r5 ELSE everything END)) v(rule_no, mode, size)
