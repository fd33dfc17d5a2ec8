WITH kept AS {{known_orders}}, joined AS {{audience_orders}}
SELECT count(*) AS n_read, count(*) - count(customer_id) AS n_null_customer,
       count(customer_id) - (SELECT count(*) FROM kept) AS n_unknown_customer,
       (SELECT count(*) FROM kept) AS n_kept,
       (SELECT count(*) FROM joined) AS n_joined,
       (SELECT count(*) FROM joined WHERE arm IS NULL) AS n_joined_without_arm,
       (SELECT coalesce(sum(round(amount * 100)), 0) / 100 FROM kept) AS amount_kept,
       (SELECT coalesce(sum(round(amount * 100)), 0) / 100 FROM joined) AS amount_joined
FROM delivery_orders
