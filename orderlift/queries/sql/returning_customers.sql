SELECT * FROM {{flagged_months}}
WHERE in_cohort AND order_month = 1 AND arm IN ('control', 'target')
