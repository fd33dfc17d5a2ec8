SELECT * EXCLUDE (bad_time), DATE '2025-03-01' AS ingestion_date
FROM {{parse_order_feed}} SEMI JOIN consumers USING (customer_id)
