WITH members AS (
    SELECT DISTINCT customer_id, is_target AS arm
    FROM ab_assignments SEMI JOIN consumers USING (customer_id)
    WHERE is_target IN ('control', 'target')
), compared AS (
    SELECT arm, coalesce(month_amount, 0) AS month_amount, coalesce(month_orders, 0) AS month_orders
    FROM members
    LEFT JOIN (SELECT * FROM {{customer_months}} WHERE order_month = 1) USING (customer_id, arm)
)
SELECT * FROM {{metric_verdicts}}
