WITH members AS (
    SELECT DISTINCT customer_id, is_target AS arm
    FROM ab_assignments SEMI JOIN consumers USING (customer_id)
    WHERE is_target IN ('control', 'target')
), spends AS (
    SELECT merchant_id AS test, customer_id, arm, sum(round(amount * 100)) / 100 AS spend
    FROM {{audience_orders}}
    WHERE month(order_ts) = 1 AND merchant_id IS NOT NULL AND arm IN ('control', 'target')
    GROUP BY ALL
), tests AS (SELECT DISTINCT test FROM spends),
samples AS (
    SELECT test, arm, coalesce(spend, 0) AS value
    FROM (SELECT *, unnest((SELECT list(test) FROM tests)) AS test FROM members)
    LEFT JOIN spends USING (test, customer_id, arm)
), stepped AS (
    SELECT *, p * count(p) OVER () / row_number() OVER (ORDER BY p) AS step FROM {{welch_test}}
), adjusted AS (
    SELECT *, CASE WHEN p IS NOT NULL THEN min(step) OVER (ORDER BY p DESC) END AS q FROM stepped
)
SELECT test AS merchant_id, n_control, n_target, mean_control, mean_target, lift, t_stat, dof,
       round(p, 6) AS p_value, round(q, 6) AS q_value, coalesce(q < 0.05, false) AS significant
FROM adjusted
