SELECT c.customer_id, is_target AS arm, active, created_at
FROM ab_assignments AS a
RIGHT JOIN consumers AS c ON c.customer_id IS NOT DISTINCT FROM a.customer_id
