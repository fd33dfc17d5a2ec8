WITH orders AS (
    SELECT * FROM {{known_orders}}
    QUALIFY order_id IS NULL OR record_no = max(record_no) OVER (PARTITION BY customer_id, order_id)
), labels AS (
    SELECT customer_id, max(is_target) AS arm
    FROM ab_assignments
    GROUP BY customer_id
    HAVING count(DISTINCT is_target) = 1
), compared AS (
    SELECT arm, count(*) FILTER (month(order_ts) = 1) AS month_orders,
           coalesce(sum(round(amount * 100)) FILTER (month(order_ts) = 1), 0) / 100 AS month_amount
    FROM orders JOIN labels USING (customer_id)
    GROUP BY customer_id, arm
    HAVING month_orders > 0 AND bool_or(month(order_ts) = 12)
)
SELECT * FROM {{metric_verdicts}}
