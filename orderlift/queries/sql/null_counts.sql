WITH orders AS (
    SELECT COLUMNS(lambda name: NOT regexp_matches(name, '(amount|latitude|longitude)$')),
           nullif(ltrim(COLUMNS('.*(?:amount|latitude|longitude)$')::VARCHAR, '-'), 'nan') AS '\0'
    FROM delivery_orders
), filled AS (
    SELECT 'consumers' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM consumers
    UNION ALL BY NAME
    SELECT 'ab_assignments' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM ab_assignments
    UNION ALL BY NAME
    SELECT 'delivery_orders' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM orders
)
SELECT table_name, column_name, n_rows, n_rows - n_filled AS n_nulls
FROM (
    UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE n_filled
)
