SELECT o.*, a.is_target AS arm, c.active, c.created_at, DATE '2025-03-01' AS ingestion_date
FROM {{typed_orders}} AS o
JOIN consumers AS c ON c.customer_id = o.customer_id
LEFT JOIN ab_assignments AS a ON a.customer_id = o.customer_id
