WITH RECURSIVE uses AS (
    SELECT customer_id, 'cpf' AS field, cpf AS value FROM delivery_orders
    UNION SELECT customer_id, 'address', delivery_address_external_id FROM delivery_orders
), links AS (
    SELECT DISTINCT one.customer_id AS here, other.customer_id AS there
    FROM uses AS one JOIN uses AS other USING (field, value)
    WHERE value <> '' AND one.customer_id <> other.customer_id
), reach AS (
    SELECT here AS customer_id, there FROM links
    UNION SELECT reach.customer_id, links.there FROM reach JOIN links ON links.here = reach.there
)
SELECT reach.customer_id, min(there) AS group_id, count(DISTINCT there) AS group_size,
       count(DISTINCT is_target) FILTER (is_target IN ('control', 'target')) = 2 AS mixed_arms
FROM reach LEFT JOIN ab_assignments AS a ON a.customer_id = reach.there
GROUP BY reach.customer_id
