WITH orders AS (SELECT * FROM {{audience_orders}} WHERE arm IN ('control', 'target')),
january AS (
    SELECT * FROM orders
    WHERE month(order_ts) = 1
      AND customer_id IN (SELECT customer_id FROM orders WHERE month(order_ts) = 12)
), tests AS (SELECT range::INTEGER AS test FROM range(1, 32)),
samples AS (
    SELECT test, arm, coalesce(sum(round(amount * 100)), 0) / 100 AS value
    FROM tests JOIN january ON day(order_ts) <= test
    GROUP BY test, customer_id, arm
)
SELECT test AS day_of_month, * EXCLUDE (test) FROM {{welch_verdict}}
