SELECT line_no,
       CASE WHEN regexp_full_match(line_text, '[ \t\r\n]*') THEN 'blank'
            WHEN kind IS NOT NULL THEN 'not_object' ELSE 'malformed' END AS reason,
       line_text
FROM {{feed_lines}}
WHERE kind IS DISTINCT FROM 'OBJECT'
