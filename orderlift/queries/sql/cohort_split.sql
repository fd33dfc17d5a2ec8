SELECT customer_id, count(*) FILTER (month(order_ts) = 12) > 0 AS in_cohort
FROM {{known_orders}}
GROUP BY customer_id
