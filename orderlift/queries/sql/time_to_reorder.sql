WITH orders AS (
    SELECT customer_id, arm, order_ts, max(order_ts) OVER () AS observed_until,
           min(order_ts) OVER (PARTITION BY customer_id, arm) AS first_ts
    FROM {{audience_orders}}
    WHERE arm IN ('control', 'target') AND order_ts IS NOT NULL
), waits AS (
    SELECT arm, min(order_ts) FILTER (order_ts > first_ts) AS second_ts,
           (epoch_us(coalesce(second_ts, max(observed_until))) - epoch_us(max(first_ts)))
               // 86400000000 AS wait_days
    FROM orders
    GROUP BY customer_id, arm
), steps AS (
    SELECT arm, wait_days,
           (SELECT count(*) FROM waits AS w
            WHERE w.arm = ended.arm AND w.wait_days >= ended.wait_days) AS n_at_risk,
           count(*) AS n_reordered
    FROM waits AS ended
    WHERE second_ts IS NOT NULL
    GROUP BY arm, wait_days
)
SELECT *,
       product(1 - n_reordered / n_at_risk) OVER (PARTITION BY arm ORDER BY wait_days) AS survival
FROM steps
