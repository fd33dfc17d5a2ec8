WITH months AS (SELECT * FROM {{customer_months}} WHERE arm IN ('control', 'target'))
SELECT customer_id, arm, base.month_orders AS base_orders, base.month_amount AS base_amount,
       coalesce(offer.month_orders, 0) AS offer_orders,
       coalesce(offer.month_amount, 0) AS offer_amount
FROM (SELECT * FROM months WHERE order_month = 12) AS base
LEFT JOIN (SELECT * FROM months WHERE order_month = 1) AS offer USING (customer_id, arm)
