WITH delivery AS (
    SELECT customer_id FROM delivery_orders
    WHERE customer_id IS NOT NULL AND record_no >= (
        SELECT min(record_no) FROM delivery_orders WHERE order_created_at >= DATE '2025-02-01'
    )
)
SELECT *, customer_id IN (SELECT customer_id FROM delivery) AS refreshed FROM {{enrich_orders}}
