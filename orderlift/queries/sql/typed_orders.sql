-- NaN is found by its text: DuckDB may answer isnan() from Parquet statistics, which omit NaN.
SELECT record_no, order_id, customer_id, merchant_id, order_created_at AS order_ts,
       CASE WHEN order_total_amount::VARCHAR NOT LIKE '%nan' THEN order_total_amount END AS amount
FROM delivery_orders
