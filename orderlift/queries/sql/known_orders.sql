SELECT * FROM {{typed_orders}} SEMI JOIN consumers USING (customer_id)
