SELECT in_from, in_to, arm, count(DISTINCT customer_id) AS n_customers
FROM {{presence_flags}}
GROUP BY ALL
