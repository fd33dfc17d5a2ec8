SELECT customer_id || '||' || strftime(order_created_at, '%Y-%m-%d %H:%M:%S') AS order_key,
       count(DISTINCT order_id) AS n_order_ids, count(*) AS n_rows
FROM delivery_orders
WHERE customer_id IS NOT NULL AND order_created_at IS NOT NULL
GROUP BY order_key
HAVING n_order_ids > 1
