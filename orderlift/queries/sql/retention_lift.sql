WITH counts AS (
    SELECT count(*) FILTER (arm = 'control') AS n_control,
           count(*) FILTER (arm = 'target') AS n_target,
           count(*) FILTER (arm = 'control' AND offer_orders > 0) AS returned_control,
           count(*) FILTER (arm = 'target' AND offer_orders > 0) AS returned_target,
           returned_control / nullif(n_control, 0) AS rate_control,
           returned_target / nullif(n_target, 0) AS rate_target,
           avg((offer_orders > 0)::INTEGER) AS pooled
    FROM {{cohort_members}}
), tested AS (
    SELECT * EXCLUDE (pooled),
           CASE WHEN rate_control > 0 THEN rate_target / rate_control - 1 END AS lift,
           CASE WHEN pooled > 0 AND pooled < 1 THEN (rate_target - rate_control)
                / sqrt(pooled * (1 - pooled) * (1 / n_control + 1 / n_target)) END AS z_stat
    FROM counts
)
SELECT * FROM {{z_verdict}}
