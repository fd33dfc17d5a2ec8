SELECT row_number() OVER (ORDER BY customer_id DESC, order_ts, record_no, arm) AS sort_position,
       customer_id, order_ts, record_no, arm, amount
FROM {{audience_orders}}
