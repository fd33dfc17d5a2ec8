WITH months AS {{customer_months}},
text_columns AS (SELECT unnest(['customer_id', 'arm']) AS column_name),
frequencies AS (
    SELECT column_name, value, count(*) AS n
    FROM (
        UNPIVOT (SELECT customer_id, arm FROM months)
        ON COLUMNS(*) INTO NAME column_name VALUE value
    )
    GROUP BY ALL
), number_columns AS (
    SELECT unnest(['order_month', 'month_orders', 'lifetime_orders', 'month_amount', 'avg_ticket'])
           AS column_name
), numbers AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (customer_id, arm))::DOUBLE FROM months)
    ON COLUMNS(*) INTO NAME column_name VALUE value
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS n_values, count(value) AS n_unique,
       first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_count
FROM text_columns LEFT JOIN frequencies USING (column_name)
GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, count(value) AS n_values, avg(value) AS mean_value,
       stddev_samp(value) AS std_value, min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
       median(value) AS median_value, quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM number_columns LEFT JOIN numbers USING (column_name)
GROUP BY column_name
