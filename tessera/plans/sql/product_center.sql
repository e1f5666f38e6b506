WITH cat AS (
  SELECT code, code_name FROM (
    SELECT code, code_name, ROW_NUMBER() OVER (PARTITION BY code ORDER BY sort_no, code_name) AS rn
    FROM code_dict WHERE code_type = 'category' AND valid_flag = '1') x WHERE rn = 1
), br AS (
  SELECT code, code_name FROM (
    SELECT code, code_name, ROW_NUMBER() OVER (PARTITION BY code ORDER BY sort_no, code_name) AS rn
    FROM code_dict WHERE code_type = 'brand' AND valid_flag = '1') x WHERE rn = 1
), s AS (
  SELECT l.product_id, SUM(COALESCE(l.qty, 0)) AS q, SUM(COALESCE(l.line_amt, 0)) AS a
  FROM order_lines l JOIN trade_orders o ON o.order_id = l.order_id
  WHERE l.del_flag = 'N' AND o.create_time >= TIMESTAMP '2024-12-02 00:00:00'
    AND o.create_time < TIMESTAMP '2025-01-01 00:00:00'
  GROUP BY l.product_id
)
SELECT p.product_id, p.product_name, p.category_code, cat.code_name AS category_name,
       p.brand_code, br.code_name AS brand_name, p.price, p.status,
       CASE WHEN p.status = 1 THEN 'active' WHEN p.status = 0 THEN 'inactive' ELSE 'unknown' END AS status_name,
       CAST(COALESCE(s.q, 0) AS DECIMAL(28,4)) AS sales_qty_30d,
       CAST(COALESCE(s.a, 0) AS DECIMAL(28,2)) AS sales_amt_30d
FROM products p
LEFT JOIN cat ON cat.code = p.category_code
LEFT JOIN br ON br.code = p.brand_code
LEFT JOIN s ON s.product_id = p.product_id
