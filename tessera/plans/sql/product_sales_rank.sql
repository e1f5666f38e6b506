WITH s AS (
  SELECT product_id, CAST(SUM(COALESCE(line_amt, 0)) AS DECIMAL(28,2)) AS sales_amt
  FROM order_lines WHERE del_flag = 'N' AND product_id IS NOT NULL GROUP BY product_id
), c AS (
  SELECT s.product_id, COALESCE(LEFT(p.category_code, 3), 'unknown') AS top_category, s.sales_amt
  FROM s LEFT JOIN products p ON p.product_id = s.product_id
)
SELECT product_id, top_category, sales_amt,
       CAST(ROW_NUMBER() OVER (PARTITION BY top_category ORDER BY sales_amt DESC, product_id) AS INTEGER) AS category_rank,
       CAST(ROW_NUMBER() OVER (ORDER BY sales_amt DESC, product_id) AS BIGINT) AS overall_rank
FROM c
