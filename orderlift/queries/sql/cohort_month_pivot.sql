SELECT customer_id, arm, max(month_orders) FILTER (order_month = 12) AS orders_start,
       coalesce(max(month_orders) FILTER (order_month = 1), 0) AS orders_next
FROM {{placed_months}}
GROUP BY customer_id, arm
HAVING orders_start IS NOT NULL
