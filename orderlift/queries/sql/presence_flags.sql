SELECT customer_id, arm, (count(*) FILTER (order_month = 12) > 0)::INTEGER AS in_from,
       (count(*) FILTER (order_month = 1) > 0)::INTEGER AS in_to
FROM {{customer_months}}
WHERE arm IS NOT NULL
GROUP BY customer_id, arm
