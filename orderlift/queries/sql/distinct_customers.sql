SELECT 'month_arm' AS grain, order_month, arm, count(DISTINCT customer_id) AS n_customers
FROM {{placed_months}}
GROUP BY order_month, arm
UNION ALL
SELECT 'overall', NULL, NULL, count(DISTINCT customer_id) FROM {{audience_orders}}
