SELECT record_no, customer_id, merchant_id, order_id, order_created_at
FROM delivery_orders
WHERE customer_id IS NULL OR merchant_id IS NULL OR order_id IS NULL OR order_created_at IS NULL
