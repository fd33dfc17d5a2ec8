WITH enriched AS {{enrich_orders}}
SELECT * FROM enriched
WHERE customer_id IN (SELECT customer_id FROM enriched WHERE order_month = 12)
