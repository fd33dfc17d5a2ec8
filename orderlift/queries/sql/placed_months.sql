SELECT * FROM {{flagged_months}} WHERE arm IS NOT NULL AND order_month IS NOT NULL
