-- Customer months with the quartiles and fences of their month and arm, in cents.
SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
FROM (
    SELECT *, quantile_cont(cents, 0.25) OVER box AS q1, quantile_cont(cents, 0.75) OVER box AS q3
    FROM {{placed_months}}
    WINDOW box AS (PARTITION BY order_month, arm)
)
