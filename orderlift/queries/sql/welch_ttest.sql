WITH months AS (SELECT * FROM {{placed_months}} WHERE arm IN ('control', 'target')),
samples AS (
    SELECT {'month': order_month, 'metric': metric} AS test, arm, value
    FROM (
        SELECT order_month, arm, unnest(['month_amount', 'month_orders', 'avg_ticket']) AS metric,
               unnest([month_amount, month_orders, avg_ticket]) AS value
        FROM months
    )
), tests AS (SELECT DISTINCT test FROM samples)
SELECT test.month AS order_month, test.metric AS metric, * EXCLUDE (test, lift, p),
       round(p, 6) AS p_value
FROM {{welch_test}}
