SELECT line_no,
       max(text) FILTER (name = 'order_id' AND json_type = 'string') AS order_id,
       max(text) FILTER (name = 'customer_id' AND json_type = 'string') AS customer_id,
       max(text) FILTER (name = 'merchant_id' AND json_type = 'string') AS merchant_id,
       max(text) FILTER (name = 'order_created_at' AND json_type = 'string') AS order_created_at,
       (max(text) FILTER (name = 'order_total_amount' AND json_type = 'number'))::DOUBLE
           AS order_total_amount,
       count(*) FILTER (name = 'order_created_at' AND json_type <> 'null') > 0 AS has_time
FROM {{feed_lines}} LEFT JOIN {{feed_fields}} USING (line_no)
WHERE kind = 'OBJECT'
GROUP BY line_no
