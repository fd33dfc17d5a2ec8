-- The verdict on spend and on orders, over compared (arm, month_amount, month_orders).
WITH tests (test) AS (VALUES ('month_amount'), ('month_orders')),
samples AS (
    SELECT 'month_amount' AS test, arm, month_amount AS value FROM compared
    UNION ALL SELECT 'month_orders', arm, month_orders FROM compared
)
SELECT test AS metric, * EXCLUDE (test) FROM {{welch_verdict}}
