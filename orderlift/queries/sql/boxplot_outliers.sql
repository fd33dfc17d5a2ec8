SELECT customer_id, arm, order_month, month_amount, low / 100 AS fence_low,
       high / 100 AS fence_high, CASE WHEN cents < low THEN 'low' ELSE 'high' END AS side
FROM {{boxed_months}}
WHERE cents NOT BETWEEN low AND high
