WITH s AS (SELECT period_id, COUNT(*) AS n FROM contract_metrics WHERE del_flag = 'N' GROUP BY period_id),
t AS (SELECT period_id, COUNT(*) AS n FROM (
        SELECT DISTINCT contract_no, contract_id, contrcat_key, pu_id, currency_code, period_id
        FROM contract_metrics WHERE del_flag = 'N') d GROUP BY period_id)
SELECT COALESCE(s.period_id, t.period_id) AS period_id, CAST(COALESCE(s.n, 0) AS BIGINT) AS source_rows,
       CAST(COALESCE(t.n, 0) AS BIGINT) AS target_rows,
       CAST(CASE WHEN COALESCE(s.n, 0) = 0 THEN NULL ELSE ROUND(CAST(COALESCE(t.n, 0) AS DECIMAL(20,0)) / s.n, 4) END
            AS DECIMAL(10,4)) AS ratio
FROM s FULL OUTER JOIN t ON s.period_id IS NOT DISTINCT FROM t.period_id
