WITH samples AS (
    SELECT least(base_orders, 5)::INTEGER AS test, arm, offer_amount AS value
    FROM {{cohort_members}}
), tests AS (SELECT DISTINCT test FROM samples),
stepped AS (
    SELECT *, p * (count(p) OVER () - row_number() OVER (ORDER BY p) + 1) AS step
    FROM {{welch_test}}
), adjusted AS (
    SELECT *, CASE WHEN p IS NOT NULL THEN least(max(step) OVER (ORDER BY p), 1) END AS holm
    FROM stepped
)
SELECT test AS segment, n_control, n_target, mean_control, mean_target, lift, t_stat, dof,
       round(p, 6) AS p_value, round(holm, 6) AS p_adjusted,
       coalesce(holm < 0.05, false) AS significant
FROM adjusted
