WITH o AS (SELECT *, CASE WHEN regexp_full_match(trim(cust_id), '[0-9]+') THEN TRY_CAST(trim(cust_id) AS BIGINT) END AS user_id
           FROM trade_orders WHERE del_flag = 'N'),
l AS (SELECT x.order_id, x.product_id, o.user_id, o.create_time, COALESCE(x.qty, 0) AS qty, COALESCE(x.line_amt, 0) AS amt
      FROM order_lines x JOIN o USING (order_id) WHERE x.del_flag = 'N' AND x.product_id IS NOT NULL),
pay AS (SELECT o.user_id, lower(p.pay_channel) AS method,
               ROW_NUMBER() OVER (PARTITION BY o.user_id ORDER BY COUNT(*) DESC, lower(p.pay_channel)) AS n
        FROM payments p JOIN o USING (order_id)
        WHERE p.pay_channel IS NOT NULL AND p.pay_time >= TIMESTAMP '2024-12-02' AND p.pay_time < TIMESTAMP '2025-01-01'
        GROUP BY o.user_id, lower(p.pay_channel)),
spent AS (SELECT user_id, SUM(COALESCE(order_amount, 0)) AS amount FROM o WHERE user_id IS NOT NULL GROUP BY user_id),
sales AS (SELECT product_id, SUM(qty) AS qty FROM l
          WHERE create_time >= TIMESTAMP '2024-12-02' AND create_time < TIMESTAMP '2025-01-01' GROUP BY product_id),
pairs AS (SELECT order_id, product_id, any_value(user_id) AS user_id, SUM(qty) AS qty, SUM(amt) AS amt FROM l GROUP BY ALL)
SELECT p.order_id, p.product_id, p.user_id, CAST(p.qty AS DECIMAL(28,4)) AS qty, CAST(p.amt AS DECIMAL(28,2)) AS line_amt,
       pay.method AS fav_pay_method,
       CASE WHEN p.user_id IS NULL THEN NULL WHEN spent.amount >= 10000 THEN 'gold' WHEN spent.amount >= 1000 THEN 'silver'
            ELSE 'bronze' END AS user_level,
       CAST(COALESCE(sales.qty, 0) AS DECIMAL(28,4)) AS product_sales_qty, products.category_code AS product_cat
FROM pairs p LEFT JOIN pay ON pay.user_id = p.user_id AND pay.n = 1 LEFT JOIN spent ON spent.user_id = p.user_id
LEFT JOIN sales ON sales.product_id = p.product_id LEFT JOIN products ON products.product_id = p.product_id
