SELECT o.*, is_target AS arm
FROM {{typed_orders}} AS o
JOIN ab_assignments AS a ON a.customer_id IS NOT DISTINCT FROM o.customer_id
