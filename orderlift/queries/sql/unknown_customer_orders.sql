SELECT * EXCLUDE (merchant_id) FROM {{typed_orders}} ANTI JOIN consumers USING (customer_id)
