WITH compared AS {{returning_customers}} SELECT * FROM {{metric_verdicts}}
