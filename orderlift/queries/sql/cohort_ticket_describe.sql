WITH described AS (
    SELECT order_month, arm, count(avg_ticket) AS n_values, avg(avg_ticket) AS mean_value,
           stddev_samp(avg_ticket) AS std_value, min(avg_ticket) AS min_value,
           quantile_cont(avg_ticket, 0.25) AS q1, median(avg_ticket) AS median_value,
           quantile_cont(avg_ticket, 0.75) AS q3, max(avg_ticket) AS max_value
    FROM {{placed_months}}
    WHERE in_cohort
    GROUP BY order_month, arm
)
SELECT order_month, arm, n_values,
       round_even(round(COLUMNS('.*_value$|^q.$') * 100, 6), 0) / 100 AS '\0'
FROM described
