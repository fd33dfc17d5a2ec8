WITH orders AS (
    SELECT *, month(order_ts)::INTEGER AS order_month, round(amount * 100)::BIGINT AS cents,
           arm IS NOT NULL AND order_ts IS NOT NULL AS placed
    FROM {{audience_orders}}
), history AS (
    SELECT record_no, customer_id, merchant_id, arm, active, created_at, order_ts, amount,
           ingestion_date, order_month,
           customer_id || '||' || strftime(order_ts, '%Y-%m-%d %H:%M:%S') AS order_key,
           CASE WHEN placed THEN coalesce(sum(cents) OVER one_month, 0) / 100 END AS month_amount,
           CASE WHEN placed THEN sum(cents) OVER one_month / (100 * count(cents) OVER one_month)
           END AS avg_ticket,
           CASE WHEN placed THEN count(*) OVER one_month END AS month_orders,
           CASE WHEN arm IS NOT NULL THEN count(order_ts) OVER (PARTITION BY customer_id, arm)
           END AS lifetime_orders,
           lag(order_ts) OVER (
               PARTITION BY customer_id ORDER BY order_ts, record_no, arm, active, created_at
           ) AS prev_order_ts
    FROM orders
    WINDOW one_month AS (PARTITION BY customer_id, arm, order_month)
)
SELECT *, (epoch_us(order_ts) - epoch_us(prev_order_ts)) // 86400000000 AS gap_days FROM history
