WITH split AS (
    SELECT *, regexp_extract(
        order_created_at,
        '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
            || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))$',
        ['local', 'sign', 'hours', 'minutes']
    ) AS part
    FROM {{feed_orders}}
)
SELECT line_no, order_id, customer_id, merchant_id,
       CASE WHEN part.local NOT LIKE '0000%' THEN try_cast(part.local AS TIMESTAMP) END
           - to_hours((part.sign || '0' || part.hours)::BIGINT)
           - to_minutes((part.sign || '0' || part.minutes)::BIGINT) AS order_ts,
       order_total_amount AS amount, has_time AND order_ts IS NULL AS bad_time
FROM split
