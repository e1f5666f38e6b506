SELECT product_id, LEFT(product_name, 50) AS product_name, LENGTH(product_name) > 50 AS name_cut,
       CAST(ROUND(price, 1) AS DECIMAL(18,1)) AS price
FROM products
