SELECT customer_id, active, created_at
FROM consumers
WHERE customer_id IS NULL OR active IS NULL OR created_at IS NULL
