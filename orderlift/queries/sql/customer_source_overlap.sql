WITH ids AS (
    SELECT customer_id AS id FROM consumers
    UNION SELECT customer_id FROM ab_assignments
    UNION SELECT customer_id FROM delivery_orders
), flags AS (
    SELECT EXISTS (SELECT 1 FROM consumers WHERE customer_id = id) AS in_consumers,
           EXISTS (SELECT 1 FROM ab_assignments WHERE customer_id = id) AS in_assignments,
           EXISTS (SELECT 1 FROM delivery_orders WHERE customer_id = id) AS in_orders
    FROM ids
    WHERE id IS NOT NULL
)
SELECT *, count(*) AS n_customers FROM flags GROUP BY ALL
