-- 2.4864748605243866 is the sum of the normal quantiles at 0.95 and 0.8.
WITH members AS {{cohort_members}},
tests (test) AS (VALUES ('month_amount'), ('month_orders')),
samples AS (
    SELECT 'month_amount' AS test, arm, offer_amount AS value FROM members
    UNION ALL SELECT 'month_orders', arm, offer_orders FROM members
)
SELECT test AS metric, n_control + n_target AS n_members, mean_control,
       CASE WHEN mean_control > 0 THEN 2.4864748605243866
            * sqrt(var_control / n_control + var_target / n_target) / mean_control
       END AS detectable_lift,
       try_cast(ceil(n_members * pow(detectable_lift / 0.02, 2)) AS BIGINT) AS members_needed
FROM {{welch_test}}
