SELECT record_no, order_id, o.customer_id, o.customer_name AS customer_name_x,
       c.customer_name AS customer_name_y, active, created_at
FROM delivery_orders AS o
LEFT JOIN consumers AS c ON c.customer_id IS NOT DISTINCT FROM o.customer_id
