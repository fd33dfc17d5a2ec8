-- The last value of every top-level key in the feed's objects.
SELECT line_no, field.key AS name, field.value ->> '$' AS text,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type) END AS json_type
FROM {{feed_lines}} AS lines,
     LATERAL json_each(CASE WHEN kind = 'OBJECT' THEN line_text END) AS field
QUALIFY row_number() OVER (PARTITION BY line_no, field.key ORDER BY field.id DESC) = 1
