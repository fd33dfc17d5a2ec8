SELECT arm, order_month, gap_days, count(*) AS n_orders, max(share) AS cumulative_share
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY arm, order_month ORDER BY gap_days) AS share
    FROM {{enrich_orders}}
    WHERE arm IS NOT NULL AND gap_days IS NOT NULL
)
GROUP BY arm, order_month, gap_days
