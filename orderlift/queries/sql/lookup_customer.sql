SELECT * EXCLUDE (created_at, ingestion_date)
FROM {{audience_orders}}
WHERE customer_id = (SELECT min(customer_id) FROM {{zero_ticket_customers}})
