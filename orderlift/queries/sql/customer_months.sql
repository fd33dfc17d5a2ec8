SELECT DISTINCT customer_id, arm, order_month, month_orders, lifetime_orders, month_amount,
       avg_ticket
FROM {{enrich_orders}}
