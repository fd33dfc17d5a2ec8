WITH active AS (
    SELECT DISTINCT customer_id, arm, date_trunc('month', order_ts)::DATE AS month_start
    FROM {{audience_orders}}
    WHERE arm IS NOT NULL AND order_ts IS NOT NULL
), states AS (
    SELECT arm, month_start, now IS NOT NULL AS now, just_before IS NOT NULL AS just_before,
           month_start > min(month_start) OVER (PARTITION BY customer_id, arm) AS ever_before
    FROM (SELECT *, true AS now FROM active)
    FULL JOIN (
        SELECT customer_id, arm, (month_start + INTERVAL 1 MONTH)::DATE AS month_start,
               true AS just_before
        FROM active
    ) USING (customer_id, arm, month_start)
)
SELECT arm, month_start,
       count(*) FILTER (now AND NOT ever_before) AS n_new,
       count(*) FILTER (now AND just_before) AS n_retained,
       count(*) FILTER (now AND ever_before AND NOT just_before) AS n_won_back,
       count(*) FILTER (NOT now) AS n_lost
FROM states
WHERE month_start <= (SELECT max(month_start) FROM active)
GROUP BY arm, month_start
