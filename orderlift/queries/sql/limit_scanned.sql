SELECT record_no, scan_position, order_id, customer_id, merchant_id, order_ts, amount
FROM (SELECT *, row_number() OVER (ORDER BY record_no) AS scan_position FROM {{typed_orders}})
SEMI JOIN consumers USING (customer_id)
WHERE scan_position <= 5000000
