WITH d AS (
  SELECT product_id, warehouse_id, CAST(snapshot_time AS DATE) AS day,
         CASE WHEN stock_qty - locked_qty <= 0 THEN 'out' ELSE 'in' END AS status
  FROM inventory_snapshots
  WHERE stock_qty IS NOT NULL AND locked_qty IS NOT NULL AND snapshot_time < TIMESTAMP '2025-01-01'
  QUALIFY row_number() OVER (PARTITION BY product_id, warehouse_id, CAST(snapshot_time AS DATE) ORDER BY snapshot_time DESC) = 1),
c AS (SELECT * FROM d QUALIFY lag(status) OVER (PARTITION BY product_id, warehouse_id ORDER BY day) IS DISTINCT FROM status),
n AS (SELECT *, lead(day) OVER (PARTITION BY product_id, warehouse_id ORDER BY day) AS following FROM c)
SELECT product_id, warehouse_id, CAST(row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY day) AS INTEGER) AS version_num,
       status, day AS effective_dt, CAST(coalesce(following - 1, DATE '9999-12-31') AS DATE) AS expiry_dt,
       CASE WHEN following IS NULL THEN 'Y' ELSE 'N' END AS is_current
FROM n
