SELECT merchant_id, count(*) AS n_rows, row_number() OVER (ORDER BY merchant_id) AS sort_position
FROM ab_assignments AS a
JOIN delivery_orders AS o ON o.customer_id IS NOT DISTINCT FROM a.customer_id
WHERE merchant_id IS NOT NULL
GROUP BY merchant_id
