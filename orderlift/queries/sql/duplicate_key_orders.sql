SELECT record_no, customer_id, merchant_id, order_id, order_created_at,
       count(*) OVER (PARTITION BY customer_id, merchant_id, order_id, order_created_at) AS n_copies
FROM delivery_orders
QUALIFY n_copies > 1
