SELECT customer_id, len(times) AS n_orders, times[1] AS last_order_ts, times[2] AS prev_order_ts,
       (epoch_us(times[1]) - epoch_us(times[2])) // 86400000000 AS gap_days
FROM (
    SELECT customer_id, list(order_created_at ORDER BY order_created_at DESC) AS times
    FROM delivery_orders
    WHERE customer_id IS NOT NULL AND order_created_at IS NOT NULL
    GROUP BY customer_id
)
