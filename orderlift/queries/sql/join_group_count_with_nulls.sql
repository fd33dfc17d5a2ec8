SELECT is_target AS arm, count(*) AS n_rows,
       row_number() OVER (ORDER BY count(*) DESC, is_target) AS sort_position
FROM delivery_orders AS o
LEFT JOIN ab_assignments AS a ON a.customer_id IS NOT DISTINCT FROM o.customer_id
GROUP BY is_target
