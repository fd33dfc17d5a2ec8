SELECT customer_id, active, created_at, count(*) OVER (PARTITION BY customer_id) AS n_copies
FROM consumers
QUALIFY n_copies > 1
