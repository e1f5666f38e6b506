WITH latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id, warehouse_id
                                 ORDER BY snapshot_time DESC, stock_qty DESC, locked_qty DESC) AS rn
    FROM inventory_snapshots) x WHERE rn = 1
), sales AS (
  SELECT l.product_id, SUM(COALESCE(l.qty, 0)) AS q
  FROM order_lines l JOIN trade_orders o ON o.order_id = l.order_id
  WHERE l.del_flag = 'N' AND o.create_time >= TIMESTAMP '2024-12-02' AND o.create_time < TIMESTAMP '2025-01-01'
  GROUP BY 1
)
SELECT latest.product_id, latest.warehouse_id, latest.snapshot_time,
       CAST(stock_qty AS DECIMAL(28,4)) AS stock_qty, CAST(locked_qty AS DECIMAL(28,4)) AS locked_qty,
       CAST(stock_qty - locked_qty AS DECIMAL(28,4)) AS available_qty,
       CAST(COALESCE(sales.q, 0) AS DECIMAL(28,4)) AS sales_qty_30d,
       CAST(CASE WHEN COALESCE(sales.q, 0) = 0 THEN NULL
                 ELSE ROUND(CAST(stock_qty - locked_qty AS DECIMAL(38,10)) / sales.q, 2) END AS DECIMAL(18,2)) AS stock_days
FROM latest LEFT JOIN sales ON sales.product_id = latest.product_id
