SELECT * EXCLUDE (has_time), '2025-03-01' AS ingestion_date
FROM {{feed_orders}} SEMI JOIN (SELECT * FROM consumers WHERE active) USING (customer_id)
ORDER BY line_no
LIMIT 50000
