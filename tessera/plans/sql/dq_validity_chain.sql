WITH v AS (
  SELECT *, MAX(scd_active_end_date) OVER (PARTITION BY pu_id ORDER BY scd_active_begin_date, pu_key
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM pu_versions WHERE del_flag = 'N'
)
SELECT pu_id, 'inverted' AS issue, pu_key FROM v WHERE scd_active_end_date < scd_active_begin_date
UNION ALL SELECT pu_id, 'gap', pu_key FROM v WHERE scd_active_begin_date > prev_end + INTERVAL 1 DAY
UNION ALL SELECT pu_id, 'overlap', pu_key FROM v WHERE scd_active_begin_date <= prev_end
UNION ALL SELECT pu_id, 'multi_active', CAST(NULL AS BIGINT) FROM v GROUP BY pu_id
  HAVING COUNT(*) FILTER (WHERE scd_active_ind = 1) > 1
