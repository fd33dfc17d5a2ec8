SELECT *, CASE WHEN bool_or(customer_id IS NULL OR is_target IS NULL) OVER ()
               THEN 'nulls' ELSE 'duplicates' END AS status
FROM ab_assignments
QUALIFY CASE WHEN status = 'nulls' THEN customer_id IS NULL OR is_target IS NULL
             ELSE count(*) OVER (PARTITION BY customer_id, is_target) > 1 END
