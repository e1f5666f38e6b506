SELECT * FROM invoice_metrics
WHERE NOT COALESCE(update_time >= TIMESTAMP '2024-04-01' AND update_time < TIMESTAMP '2024-07-01' AND del_flag = 'N', FALSE)
UNION ALL
SELECT * FROM invoice_metrics
WHERE COALESCE(update_time >= TIMESTAMP '2024-04-01' AND update_time < TIMESTAMP '2024-07-01' AND del_flag = 'N', FALSE)
  AND inv_flag IS DISTINCT FROM 'inv_adj'
