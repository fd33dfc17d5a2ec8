SELECT * FROM {{known_orders}} ORDER BY record_no LIMIT 50000
