WITH stored AS (
    SELECT order_id, struct_pack(customer_id, merchant_id, order_ts, amount) AS before
    FROM {{typed_orders}}
    QUALIFY record_no = max(record_no) OVER (PARTITION BY order_id)
), incoming AS (
    SELECT order_id, struct_pack(customer_id, merchant_id, order_ts, amount) AS after
    FROM {{parse_order_feed}}
    QUALIFY line_no = max(line_no) OVER (PARTITION BY order_id)
)
SELECT order_id, unnest(coalesce(after, before)),
       CASE WHEN before IS NULL THEN 'inserted' WHEN after IS NULL THEN 'untouched'
            WHEN before IS NOT DISTINCT FROM after THEN 'unchanged' ELSE 'updated' END AS outcome
FROM stored FULL JOIN incoming USING (order_id)
WHERE order_id IS NOT NULL
