SELECT order_month,
       count(DISTINCT customer_id) FILTER (arm = 'control') AS n_control,
       count(DISTINCT customer_id) FILTER (arm = 'target') AS n_target,
       n_control / (n_control + n_target) AS share_control,
       n_target / (n_control + n_target) AS share_target,
       n_target - n_control AS difference,
       n_target / nullif(n_control, 0) - 1 AS relative_difference
FROM {{placed_months}}
WHERE arm IN ('control', 'target')
GROUP BY order_month
