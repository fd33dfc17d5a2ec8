SELECT in_cohort, order_month, arm, round_even(avg(cents), 0) / 100 AS mean_value,
       round_even(median(cents), 0) / 100 AS median_value, min(month_amount) AS min_value,
       max(month_amount) AS max_value, round_even(stddev_samp(cents), 0) / 100 AS std_value
FROM {{placed_months}}
GROUP BY in_cohort, order_month, arm
