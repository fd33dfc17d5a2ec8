WITH orders AS (
    SELECT customer_id, arm, date_trunc('week', order_ts)::DATE AS order_week,
           min(order_week) OVER (PARTITION BY customer_id, arm) AS cohort_week
    FROM {{audience_orders}}
    WHERE arm IS NOT NULL AND order_ts IS NOT NULL
), sizes AS (
    SELECT arm, cohort_week, count(DISTINCT customer_id) AS cohort_size FROM orders GROUP BY ALL
)
SELECT arm, cohort_week, ((order_week - cohort_week) // 7)::INTEGER AS week_offset,
       count(DISTINCT customer_id) AS n_customers, cohort_size,
       n_customers / cohort_size AS retention
FROM orders JOIN sizes USING (arm, cohort_week)
GROUP BY arm, cohort_week, week_offset, cohort_size
