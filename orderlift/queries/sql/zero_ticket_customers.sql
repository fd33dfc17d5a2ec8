SELECT DISTINCT customer_id FROM {{customer_months}} WHERE avg_ticket = 0
