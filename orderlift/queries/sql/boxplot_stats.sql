SELECT order_month, arm, count(*) AS n_values, max(b.q1) / 100 AS q1,
       median(cents) / 100 AS median_value, max(b.q3) / 100 AS q3,
       least(min(cents) FILTER (cents >= low), max(b.q1)) / 100 AS whisker_low,
       greatest(max(cents) FILTER (cents <= high), max(b.q3)) / 100 AS whisker_high,
       count(*) FILTER (cents NOT BETWEEN low AND high) AS n_outliers
FROM {{boxed_months}} AS b
GROUP BY order_month, arm
