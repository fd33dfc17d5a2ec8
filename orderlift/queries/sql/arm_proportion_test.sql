WITH assigned AS (
    SELECT DISTINCT customer_id, is_target FROM ab_assignments
    WHERE customer_id IS NOT NULL AND is_target IN ('control', 'target')
), shares AS (
    SELECT order_month, n_control, n_target, share_target AS observed_share,
           (SELECT avg((is_target = 'target')::INTEGER) FROM assigned) AS expected_share
    FROM {{arm_balance}}
), tested AS (
    SELECT *, (observed_share - expected_share)
           / nullif(sqrt(expected_share * (1 - expected_share) / (n_control + n_target)), 0)
           AS z_stat
    FROM shares
)
SELECT * EXCLUDE (p), round(p, 6) AS p_value, coalesce(p < 0.05, false) AS significant
FROM (SELECT *, 1 - 2 * abs({{normal_tail}} - 0.5) AS p FROM tested)
