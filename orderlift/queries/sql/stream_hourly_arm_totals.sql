SELECT date_trunc('hour', order_ts) AS hour_start, arm, count(*) AS n_orders,
       coalesce(sum(round(amount * 100)), 0) / 100 AS amount
FROM {{audience_orders}}
WHERE arm IS NOT NULL AND order_ts IS NOT NULL
GROUP BY hour_start, arm
