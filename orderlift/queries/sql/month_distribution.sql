SELECT month(order_ts)::INTEGER AS order_month, arm, active, count(*) AS n_rows,
       sum(n_rows) OVER (PARTITION BY order_month)::BIGINT AS month_total,
       round_even(10000 * n_rows / month_total, 0) / 100 AS share_pct
FROM {{audience_orders}}
WHERE order_ts IS NOT NULL AND arm IS NOT NULL AND active IS NOT NULL
GROUP BY order_month, arm, active
