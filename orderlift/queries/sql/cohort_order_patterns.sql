SELECT arm, orders_next, orders_start, count(*) AS n_customers
FROM {{cohort_month_pivot}}
GROUP BY ALL
