SELECT c.customer_id, active, created_at
FROM consumers AS c
ANTI JOIN delivery_orders AS o ON o.customer_id IS NOT DISTINCT FROM c.customer_id
