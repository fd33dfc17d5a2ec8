WITH consumer_rows AS (
    SELECT [customer_id] AS id, [customer_id, active::VARCHAR, created_at::VARCHAR] AS full_key
    FROM consumers
), assignment_rows AS (
    SELECT [customer_id] AS id, [customer_id, is_target] AS full_key FROM ab_assignments
), order_rows AS (
    SELECT [customer_id, merchant_id, order_id, order_ts::VARCHAR] AS full_key FROM {{known_orders}}
), loaded AS (
    SELECT 'consumers_full' AS check_name, full_key AS checked, full_key FROM consumer_rows
    UNION ALL SELECT 'consumers_id', id, full_key FROM consumer_rows
    UNION ALL SELECT 'assignments_full', full_key, full_key FROM assignment_rows
    UNION ALL SELECT 'assignments_id', id, full_key FROM assignment_rows
    UNION ALL SELECT 'orders_full', full_key, full_key FROM order_rows
), filled AS (SELECT * FROM loaded WHERE list_count(checked) = len(checked)),
staged AS (
    SELECT 'as_loaded' AS stage, * FROM loaded
    UNION ALL SELECT 'nulls_dropped', * FROM filled
    UNION ALL SELECT DISTINCT 'repeats_dropped', * FROM filled
), checks AS (
    SELECT check_name, unnest(['as_loaded', 'nulls_dropped', 'repeats_dropped']) AS stage
    FROM unnest(['consumers_full', 'consumers_id', 'assignments_full', 'assignments_id',
                 'orders_full']) AS names (check_name)
), counts AS (
    SELECT check_name, stage, count(checked) AS n_rows,
           count(*) FILTER (list_count(checked) < len(checked)) AS n_null,
           count(*) FILTER (copies > 1) AS n_repeated
    FROM checks
    LEFT JOIN (
        SELECT *, count(*) OVER (PARTITION BY check_name, stage, checked) AS copies FROM staged
    ) USING (check_name, stage)
    GROUP BY check_name, stage
)
SELECT check_name, stage, n_rows,
       CASE WHEN n_null > 0 THEN 'nulls'
            WHEN n_repeated > 0 THEN 'duplicates' ELSE 'ok' END AS status,
       CASE WHEN n_null > 0 THEN n_null ELSE n_repeated END AS n_bad_rows, status = 'ok' AS passed
FROM counts
