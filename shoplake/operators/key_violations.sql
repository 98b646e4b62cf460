-- Null or repeated primary keys of the raw extracts, per table and day (DuckDB dialect).
WITH users AS (
  SELECT 'shop_users' AS table_name, snapshot_date, user_id AS key_value,
         count(*) AS row_count,
         count(DISTINCT (user_id, snapshot_date, signup_date, country)) AS distinct_rows
  FROM shop_users GROUP BY snapshot_date, user_id
), products AS (
  SELECT 'shop_products', snapshot_date, product_id, count(*),
         count(DISTINCT (product_id, snapshot_date, category, price))
  FROM shop_products GROUP BY snapshot_date, product_id
), orders AS (
  SELECT 'shop_orders', snapshot_date, order_id, count(*),
         count(DISTINCT (order_id, snapshot_date, user_id, product_id, quantity, total_amount))
  FROM shop_orders GROUP BY snapshot_date, order_id
)
SELECT * FROM (SELECT * FROM users UNION ALL SELECT * FROM products UNION ALL SELECT * FROM orders)
WHERE key_value IS NULL OR row_count >= 2
