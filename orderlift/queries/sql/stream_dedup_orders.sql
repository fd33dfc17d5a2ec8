SELECT record_no, customer_id, merchant_id, order_id, order_ts AS order_created_at, amount
FROM {{typed_orders}}
QUALIFY record_no = min(record_no) OVER (PARTITION BY customer_id, merchant_id, order_id, order_ts)
