WITH orders AS (
    SELECT * FROM {{known_orders}}
    QUALIFY order_id IS NULL OR record_no = max(record_no) OVER (PARTITION BY customer_id, order_id)
), labels AS (
    SELECT customer_id, max(is_target) AS arm
    FROM ab_assignments
    GROUP BY customer_id
    HAVING count(DISTINCT is_target) = 1
), members AS (
    SELECT arm, count(*) FILTER (month(order_ts) = 12) AS base_orders,
           coalesce(sum(round(amount * 100)) FILTER (month(order_ts) = 1), 0) / 100 AS spend,
           if(arm = 'target', 0.25 + count(*) FILTER (month(order_ts) = 1), 0)::DOUBLE AS cost
    FROM labels SEMI JOIN consumers USING (customer_id) LEFT JOIN orders USING (customer_id)
    WHERE arm IN ('control', 'target')
    GROUP BY customer_id, arm
), segmented AS (
    SELECT *, unnest([if(base_orders < 5, base_orders::TEXT, '5+'), 'all']) AS segment FROM members
    UNION ALL BY NAME SELECT 'all' AS segment
)
SELECT segment,
       count(*) FILTER (arm = 'control') AS n_control,
       count(*) FILTER (arm = 'target') AS n_target,
       coalesce(sum(cost), 0) AS offer_cost,
       n_target * (avg(spend) FILTER (arm = 'target') - avg(spend) FILTER (arm = 'control'))
           AS extra_spend,
       0.2 * extra_spend - offer_cost AS net_return,
       CASE WHEN offer_cost > 0 THEN net_return / offer_cost END AS roi,
       n_target * sqrt(var_samp(0.2 * spend - cost) FILTER (arm = 'control') / n_control
                     + var_samp(0.2 * spend - cost) FILTER (arm = 'target') / n_target) AS std_error
FROM segmented
GROUP BY segment
