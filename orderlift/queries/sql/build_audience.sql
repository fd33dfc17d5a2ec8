SELECT customer_id, is_target AS arm, active, created_at
FROM (SELECT * FROM ab_assignments WHERE customer_id IS NOT NULL)
FULL JOIN consumers USING (customer_id)
