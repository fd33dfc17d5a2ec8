SELECT row_number() OVER (ORDER BY avg_ticket, customer_id, arm, order_month) AS sort_position,
       customer_id, arm, order_month, avg_ticket
FROM {{flagged_months}}
WHERE in_cohort
