WITH customers AS (
    SELECT *, sum(cents) OVER one_arm / (100 * sum(month_orders) OVER one_arm) AS ratio
    FROM {{returning_customers}}
    WINDOW one_arm AS (PARTITION BY arm)
), arms AS (
    SELECT arm, count(*) AS n, max(ratio) AS ratio,
           round(var_samp(month_amount - ratio * month_orders), 12)
               / count(*) / pow(avg(month_orders), 2) AS spread
    FROM customers
    GROUP BY arm
), tested AS (
    SELECT coalesce(max(n) FILTER (arm = 'control'), 0) AS n_control,
           coalesce(max(n) FILTER (arm = 'target'), 0) AS n_target,
           max(ratio) FILTER (arm = 'control') AS ratio_control,
           max(ratio) FILTER (arm = 'target') AS ratio_target,
           CASE WHEN ratio_control > 0 THEN ratio_target / ratio_control - 1 END AS lift,
           CASE WHEN count(spread) = 2 THEN sqrt(sum(spread)) END AS std_error,
           (ratio_target - ratio_control) / nullif(std_error, 0) AS z_stat
    FROM arms
)
SELECT * FROM {{z_verdict}}
