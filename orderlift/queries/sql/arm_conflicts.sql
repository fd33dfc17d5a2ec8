SELECT customer_id, count(*) AS n_assignments, count(DISTINCT is_target) AS n_arms,
       count(DISTINCT is_target) FILTER (is_target IN ('control', 'target')) = 2 AS in_both_arms,
       (SELECT count(*) FROM delivery_orders AS o WHERE o.customer_id = a.customer_id) AS n_orders
FROM ab_assignments AS a
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING count(*) > 1
