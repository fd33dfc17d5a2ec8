WITH months AS (
    SELECT customer_id, arm, order_month, month_orders, lifetime_orders, month_amount, avg_ticket,
           min(order_ts) AS first_order_ts
    FROM {{cohort_orders}}
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY customer_id DESC, first_order_ts, arm) AS sort_position,
       * EXCLUDE (first_order_ts)
FROM months
QUALIFY sort_position <= 20
