WITH orders AS (
    SELECT order_created_at,
           (epoch_us(max(order_created_at) OVER earlier) - epoch_us(order_created_at)) / 1e6 AS late
    FROM delivery_orders
    WINDOW earlier AS (ORDER BY record_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT CASE WHEN order_created_at IS NULL THEN 'no_time'
            WHEN late IS NULL OR late <= 0 THEN 'in_order'
            WHEN late < 60 THEN 'under_minute'
            WHEN late < 3600 THEN 'under_hour'
            WHEN late < 86400 THEN 'under_day'
            WHEN late < 604800 THEN 'under_week'
            ELSE 'week_or_more' END AS lateness_band,
       count(*) AS n_orders, count(*) / (SELECT count(*) FROM orders) AS order_share
FROM orders
GROUP BY lateness_band
