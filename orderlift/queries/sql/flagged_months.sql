-- Customer months with whether the customer ordered in December.
WITH months AS {{customer_months}}
SELECT *, customer_id IN (SELECT customer_id FROM months WHERE order_month = 12) AS in_cohort,
       round(month_amount * 100) AS cents
FROM months
